"""Each job against an independent DuckDB formulation, on the small and the odd tables."""

import duckdb
import pytest

from tapeline.plans import market
from tapeline.plans import duckdb_sql as sql


def _duck(folder):
    con = duckdb.connect()
    for t in ("csv_lines", "json_lines", "tick_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_approximate_counts_within_tolerance(spark, odd_dir):
    exact = _duck(odd_dir).execute("""
        SELECT trade_dt, exchange, count(DISTINCT symbol) AS n FROM tick_events
        WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL
        GROUP BY ALL""").df()
    approx = market.approx_daily_symbol_count(spark, odd_dir).toPandas()
    for df in (exact, approx):
        df["trade_dt"] = df["trade_dt"].astype(str).str[:10]
    merged = exact.merge(approx, on=["trade_dt", "exchange"], how="outer")
    assert len(merged) == len(exact) == len(approx)
    assert ((merged["approx_symbols"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()


def test_spread_quantiles_within_rank_tolerance(spark, small_dir):
    import math

    spreads = _duck(small_dir).execute(f"""
        SELECT trade_dt, symbol, exchange, list_sort(list(CAST(ask_pr - bid_pr AS DOUBLE))) AS s
        FROM ({sql.CORRECTED_QUOTES_SQL}) q WHERE ask_pr >= bid_pr GROUP BY ALL""").df()
    approx = market.approx_spread_quantiles(spark, small_dir).toPandas()
    for df in (spreads, approx):
        df["trade_dt"] = df["trade_dt"].astype(str).str[:10]
    merged = spreads.merge(approx, on=["trade_dt", "symbol", "exchange"])
    assert len(merged) == len(spreads) == len(approx)
    for _, r in merged.iterrows():
        s = list(r["s"])
        n = len(s)
        assert r["n_quotes"] == n
        for q, col in ((0.5, "spread_p50"), (0.95, "spread_p95")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(s) if abs(v - r[col]) < 1e-9]
            assert any(abs(p - target) <= 0.01 * n + 1 for p in positions)
