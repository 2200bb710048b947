"""Shared inputs of the warehouse queries, derived once per query plan.

``Inputs`` reads the six feeds from a folder and derives, lazily, what most
queries need: typed transaction lines, the fact table, the blacklist facts and
the four dimension histories.  Everything stays a lazy DataFrame; Spark reuses
identical exchanges inside one plan.  ``through`` restricts every feed to
business dates up to a given date, which is how the warehouse stood after that
date's load.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import facts as facts_ops
from cardlake.operators import fraud
from cardlake.operators import history as hist
from cardlake.operators import staging
from cardlake.operators.asof import owner_timeline
from cardlake.checkpoints import stored_copy
from cardlake.sources import feeds


class Inputs:
    def __init__(self, spark: SparkSession, folder: str, through: dt.date | str | None = None):
        self.spark = spark
        self.folder = folder
        self.through = dt.date.fromisoformat(through) if isinstance(through, str) else through

    def _upto(self, df: DataFrame, date_col: str) -> DataFrame:
        if self.through is None:
            return df
        if date_col == "business_date":
            return feeds.of_dated_files(df, self.through)
        return df.where(F.col(date_col) <= F.lit(self.through))

    @cached_property
    def lines(self) -> DataFrame:
        return self._upto(feeds.transaction_lines(self.spark, self.folder), "business_date")

    @cached_property
    def terminal_rows(self) -> DataFrame:
        return self._upto(feeds.terminal_rows(self.spark, self.folder), "business_date")

    @cached_property
    def blacklist_rows(self) -> DataFrame:
        return self._upto(feeds.blacklist_rows(self.spark, self.folder), "business_date")

    @cached_property
    def client_extracts(self) -> DataFrame:
        return self._upto(feeds.client_extracts(self.spark, self.folder), "extract_date")

    @cached_property
    def account_extracts(self) -> DataFrame:
        return self._upto(feeds.account_extracts(self.spark, self.folder), "extract_date")

    @cached_property
    def card_extracts(self) -> DataFrame:
        return self._upto(feeds.card_extracts(self.spark, self.folder), "extract_date")

    @cached_property
    def typed(self) -> DataFrame:
        return staging.typed_lines(self.lines)

    @cached_property
    def facts(self) -> DataFrame:
        return facts_ops.first_arrival_facts(self.typed)

    @cached_property
    def blacklist(self) -> DataFrame:
        return facts_ops.first_listings(self.blacklist_rows)

    @cached_property
    def clients(self) -> DataFrame:
        return hist.build_history(self.client_extracts, hist.CLIENTS, "extract_date")

    @cached_property
    def accounts(self) -> DataFrame:
        return hist.build_history(self.account_extracts, hist.ACCOUNTS, "extract_date")

    @cached_property
    def cards(self) -> DataFrame:
        return hist.build_history(self.card_extracts, hist.CARDS, "extract_date")

    @cached_property
    def terminals(self) -> DataFrame:
        return hist.build_history(self.terminal_rows, hist.TERMINALS, "business_date")

    @cached_property
    def owners(self) -> DataFrame:
        """Per card, the segments over which its account and owner stay fixed."""
        return owner_timeline(self.cards, self.accounts, self.clients)

    @cached_property
    def judged(self) -> DataFrame:
        """The facts as the sequence rules judge them, stored when first asked for."""
        return fraud.judged_facts(fraud.facts_with_city(self.facts, self.terminals))

    @cached_property
    def dated_owners(self) -> DataFrame:
        """``owners`` as they were known after each business date's load."""
        known = [hist.known_versions(self.history_with_lineage(n), hist.DIMENSIONS[n]) for n in ("cards", "accounts", "clients")]
        return owner_timeline(*known)

    def materialize(self, *names: str) -> Inputs:
        """Compute the named inputs once and keep them in the checkpoint folder.

        For jobs that reuse an input across many separate Spark jobs (a loop
        over dates); the copy also cuts the lineage, so a lost executor
        recomputes from it rather than from the raw feeds.
        """
        done = self.__dict__.setdefault("_materialized", set())
        for name in names:
            if name not in done:
                self.__dict__[name] = stored_copy(getattr(self, name))
                done.add(name)
        return self

    def use(self, name: str, df: DataFrame) -> Inputs:
        """Take ``name`` from an already stored copy (for example a table just written)."""
        self.__dict__[name] = df
        self.__dict__.setdefault("_materialized", set()).add(name)
        return self

    def use_lineage(self, name: str, df: DataFrame) -> Inputs:
        """Take a history with its lineage from an already stored copy."""
        self.__dict__.setdefault("_lineage", {})[name] = df
        return self

    def history(self, name: str) -> DataFrame:
        return {
            "clients": self.clients,
            "accounts": self.accounts,
            "cards": self.cards,
            "terminals": self.terminals,
        }[name]

    def history_with_lineage(self, name: str) -> DataFrame:
        if name in self.__dict__.get("_lineage", {}):
            return self.__dict__["_lineage"][name]
        dim = hist.DIMENSIONS[name]
        source, date_col = {
            "clients": (self.client_extracts, "extract_date"),
            "accounts": (self.account_extracts, "extract_date"),
            "cards": (self.card_extracts, "extract_date"),
            "terminals": (self.terminal_rows, "business_date"),
        }[name]
        return hist.build_history(source, dim, date_col, with_lineage=True)
