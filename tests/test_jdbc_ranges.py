"""Key ranges of a parallel extract cover every key exactly once."""

import duckdb

from cardlake.sources.jdbc import digit_bounds, key_range_predicates


def test_ranges_cover_each_key_once():
    keys = ["0000000000", "0000000001", "0499999999", "0500000000", "9999999999", "00 1", "x'y", None]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (client_id VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    hits = []
    for clause in key_range_predicates("client_id", digit_bounds(10, 4) + ["x'"]):
        hits += [r[0] for r in con.execute(f"SELECT client_id FROM t WHERE {clause}").fetchall()]
    assert sorted(hits, key=str) == sorted(keys, key=str)


def test_digit_bounds():
    assert digit_bounds(4, 4) == ["2500", "5000", "7500"]
