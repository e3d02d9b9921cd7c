"""DuckDB formulations of the corrected tables, used to cross-check the Spark plans.

They are written independently of the Spark code: ``QUALIFY`` for the
corrections, an interval ``RANGE`` frame for the moving average and
``ASOF JOIN`` for the last trade. Views are named after the tables.
"""

CORRECTED_TRADES_SQL = """
SELECT trade_dt, 'T' AS rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       trade_pr, trade_size
FROM tick_events
WHERE partition = 'T' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND trade_pr IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
  ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST) = 1
"""

CORRECTED_QUOTES_SQL = """
SELECT trade_dt, 'Q' AS rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       bid_pr, bid_size, ask_pr, ask_size
FROM tick_events
WHERE partition = 'Q' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND bid_pr IS NOT NULL
  AND ask_pr IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
  ORDER BY arrival_tm DESC NULLS LAST, bid_pr DESC NULLS LAST, ask_pr DESC NULLS LAST,
           bid_size DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
"""


def moving_average_sql(window: str = "INTERVAL 1800 SECOND", time: str = "event_tm") -> str:
    """Corrected trades with ``mov_avg_pr`` over an inclusive interval frame on ``time``."""
    return f"""
SELECT ct.*, CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
FROM ({CORRECTED_TRADES_SQL}) ct
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY {time}
             RANGE BETWEEN {window} PRECEDING AND CURRENT ROW)
"""


MOVING_AVERAGE_30M_SQL = moving_average_sql()

DAILY_CLOSE_SQL = f"""
SELECT trade_dt, symbol, exchange, trade_pr AS close_pr, event_tm AS close_tm,
       event_seq_nb AS close_seq_nb
FROM ({CORRECTED_TRADES_SQL}) ct
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                           ORDER BY event_tm DESC, event_seq_nb DESC) = 1
"""


def enriched_quotes_sql(averages: str = MOVING_AVERAGE_30M_SQL, match: str = ">=",
                        close: str = "calendar") -> str:
    """Enriched quotes. ``match`` is ``>=`` for the trade at or before the quote,
    ``<=`` for the one at or after; ``close`` is ``calendar`` or ``session``."""
    if close == "calendar":
        closes = f"""SELECT trade_dt + 1 AS for_dt, symbol, exchange, close_pr
                     FROM ({DAILY_CLOSE_SQL}) d"""
        close_join = """LEFT JOIN closes c ON c.for_dt = m.trade_dt AND c.symbol = m.symbol
                        AND c.exchange = m.exchange"""
    else:
        closes = f"""SELECT trade_dt AS close_dt, symbol, exchange, close_pr
                     FROM ({DAILY_CLOSE_SQL}) d"""
        close_join = """LEFT JOIN closes c ON c.symbol = m.symbol AND c.exchange = m.exchange
                        AND c.close_dt = (SELECT max(c2.close_dt) FROM closes c2
                                          WHERE c2.symbol = m.symbol AND c2.exchange = m.exchange
                                            AND c2.close_dt < m.trade_dt)"""
    pick = "DESC" if match == ">=" else "DESC"
    return f"""
WITH q AS ({CORRECTED_QUOTES_SQL}),
ma AS ({averages}),
ma1 AS (SELECT * FROM ma QUALIFY row_number() OVER (
          PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb {pick}) = 1),
m AS (
  SELECT q.*, ma1.trade_pr AS last_trade_pr, ma1.mov_avg_pr AS last_mov_avg_pr
  FROM q ASOF LEFT JOIN ma1
    ON q.trade_dt = ma1.trade_dt AND q.symbol = ma1.symbol AND q.exchange = ma1.exchange
   AND q.event_tm {match} ma1.event_tm
),
closes AS ({closes})
SELECT m.trade_dt, 'Q' AS rec_type, m.symbol, m.exchange, m.event_tm, m.event_seq_nb,
       CAST(coalesce(c.close_pr, 0) AS DECIMAL(18,4)) AS close_pr,
       m.bid_pr, m.bid_size, m.ask_pr, m.ask_size, m.last_trade_pr, m.last_mov_avg_pr,
       CAST(m.bid_pr - coalesce(c.close_pr, 0) AS DECIMAL(19,4)) AS bid_pr_mv,
       CAST(m.ask_pr - coalesce(c.close_pr, 0) AS DECIMAL(19,4)) AS ask_pr_mv
FROM m {close_join}
"""


ENRICHED_QUOTES_SQL = enriched_quotes_sql()


def _keyed(cols: str = "*") -> str:
    return f"""SELECT {cols} FROM tick_events
WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL
  AND exchange IS NOT NULL AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL"""


TRADE_MOVING_AVERAGE_30M_SQL = f"""
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr
FROM ({MOVING_AVERAGE_30M_SQL}) m
"""

MOVING_AVERAGE_12H_SQL = moving_average_sql("43200", "epoch(date_trunc('second', event_tm))")

TRADE_MOVING_AVERAGE_12H_SQL = f"""
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr
FROM ({MOVING_AVERAGE_12H_SQL}) m
"""

ENRICHED_QUOTES_AS_CODED_SQL = enriched_quotes_sql(MOVING_AVERAGE_12H_SQL, match="<=")
ENRICHED_QUOTES_SESSION_CLOSE_SQL = enriched_quotes_sql(close="session")


def _asof_sql(match: str, prefix: str) -> str:
    return f"""
WITH q AS ({CORRECTED_QUOTES_SQL}),
ma AS ({MOVING_AVERAGE_30M_SQL}),
ma1 AS (SELECT * FROM ma QUALIFY row_number() OVER (
          PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       ma1.trade_pr AS {prefix}trade_pr, ma1.event_tm AS {prefix}trade_tm,
       ma1.mov_avg_pr AS {prefix}mov_avg_pr
FROM q ASOF LEFT JOIN ma1
  ON q.trade_dt = ma1.trade_dt AND q.symbol = ma1.symbol AND q.exchange = ma1.exchange
 AND q.event_tm {match} ma1.event_tm
"""


QUOTE_LAST_TRADE_SQL = _asof_sql(">=", "last_")
QUOTE_NEXT_TRADE_SQL = _asof_sql("<=", "next_")

QUOTE_PRIOR_CLOSE_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}), d AS ({DAILY_CLOSE_SQL})
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
       d.close_pr IS NOT NULL AS has_close,
       CAST(coalesce(d.close_pr, 0) AS DECIMAL(18,4)) AS close_pr
FROM q LEFT JOIN d ON d.trade_dt + 1 = q.trade_dt AND d.symbol = q.symbol
                  AND d.exchange = q.exchange
"""

QUOTE_PRIOR_SESSION_CLOSE_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}), d AS ({DAILY_CLOSE_SQL}),
p AS (SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
             (SELECT max(d.trade_dt) FROM d WHERE d.symbol = q.symbol AND d.exchange = q.exchange
                AND d.trade_dt < q.trade_dt) AS close_dt
      FROM q)
SELECT p.*, CAST(coalesce(d.close_pr, 0) AS DECIMAL(18,4)) AS close_pr
FROM p LEFT JOIN d ON d.trade_dt = p.close_dt AND d.symbol = p.symbol AND d.exchange = p.exchange
"""

QUOTE_PRICE_MOVEMENT_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}), d AS ({DAILY_CLOSE_SQL})
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       CAST(coalesce(d.close_pr, 0) AS DECIMAL(18,4)) AS close_pr,
       CAST(q.bid_pr - coalesce(d.close_pr, 0) AS DECIMAL(19,4)) AS bid_pr_mv,
       CAST(q.ask_pr - coalesce(d.close_pr, 0) AS DECIMAL(19,4)) AS ask_pr_mv
FROM q LEFT JOIN d ON d.trade_dt + 1 = q.trade_dt AND d.symbol = q.symbol
                  AND d.exchange = q.exchange
"""

EVENT_TIMELINE_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}), ma AS ({MOVING_AVERAGE_30M_SQL}),
u AS (
  SELECT trade_dt, 'T' AS rec_type, symbol, exchange, event_tm, event_seq_nb,
         NULL::DECIMAL(18,4) AS bid_pr, NULL::BIGINT AS bid_size, NULL::DECIMAL(18,4) AS ask_pr,
         NULL::BIGINT AS ask_size, trade_pr, mov_avg_pr, 0 AS side FROM ma
  UNION ALL
  SELECT trade_dt, 'Q', symbol, exchange, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr,
         ask_size, NULL, NULL, 1 FROM q)
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr,
       ask_size, trade_pr, mov_avg_pr,
       last_value(trade_pr IGNORE NULLS) OVER w AS last_trade_pr,
       last_value(mov_avg_pr IGNORE NULLS) OVER w AS last_mov_avg_pr
FROM u
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, side, event_seq_nb
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONSOLIDATED_LAST_TRADE_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}),
t1 AS (SELECT * FROM ({CORRECTED_TRADES_SQL}) t QUALIFY row_number() OVER (
         PARTITION BY trade_dt, symbol, event_tm ORDER BY event_seq_nb DESC, exchange DESC) = 1)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, t1.trade_pr AS cons_trade_pr,
       t1.exchange AS cons_trade_exchange, t1.event_tm AS cons_trade_tm
FROM q ASOF LEFT JOIN t1 ON q.trade_dt = t1.trade_dt AND q.symbol = t1.symbol
                        AND q.event_tm >= t1.event_tm
"""

NATIONAL_BEST_BID_OFFER_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}),
q1 AS (SELECT * FROM q QUALIFY row_number() OVER (
         PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1),
ex AS (SELECT DISTINCT trade_dt, symbol, exchange AS ex FROM q),
probe AS (SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, ex.ex
          FROM q JOIN ex ON ex.trade_dt = q.trade_dt AND ex.symbol = q.symbol),
standing AS (
  SELECT p.*, s.bid_pr, s.bid_size, s.ask_pr, s.ask_size, s.event_tm IS NOT NULL AS has
  FROM probe p ASOF LEFT JOIN q1 s
    ON s.trade_dt = p.trade_dt AND s.symbol = p.symbol AND s.exchange = p.ex
   AND p.event_tm >= s.event_tm),
agg AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
         count(*) FILTER (WHERE has) AS n_exchanges,
         max(bid_pr) FILTER (WHERE has AND bid_size > 0) AS best_bid_pr,
         min(ask_pr) FILTER (WHERE has AND ask_size > 0) AS best_ask_pr
  FROM standing GROUP BY ALL)
SELECT a.trade_dt, a.symbol, a.exchange, a.event_tm, a.event_seq_nb, a.n_exchanges,
       a.best_bid_pr,
       (SELECT min(s.ex) FROM standing s WHERE s.trade_dt = a.trade_dt AND s.symbol = a.symbol
          AND s.exchange = a.exchange AND s.event_tm = a.event_tm
          AND s.event_seq_nb = a.event_seq_nb AND s.has AND s.bid_size > 0
          AND s.bid_pr = a.best_bid_pr) AS best_bid_exchange,
       a.best_ask_pr,
       (SELECT min(s.ex) FROM standing s WHERE s.trade_dt = a.trade_dt AND s.symbol = a.symbol
          AND s.exchange = a.exchange AND s.event_tm = a.event_tm
          AND s.event_seq_nb = a.event_seq_nb AND s.has AND s.ask_size > 0
          AND s.ask_pr = a.best_ask_pr) AS best_ask_exchange
FROM agg a
"""

CROSSED_LOCKED_QUOTES_SQL = f"""
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr, ask_size,
       CASE WHEN bid_pr > ask_pr THEN 'crossed' ELSE 'locked' END AS state
FROM ({CORRECTED_QUOTES_SQL}) q WHERE bid_pr >= ask_pr
"""

QUOTE_SPREAD_STATS_SQL = f"""
SELECT trade_dt, symbol, exchange, count(*) AS quotes,
       count(*) FILTER (WHERE bid_pr > ask_pr) AS crossed,
       CAST(sum(ask_pr - bid_pr) FILTER (WHERE ask_pr >= bid_pr) AS DOUBLE)
         / count(*) FILTER (WHERE ask_pr >= bid_pr) AS avg_spread,
       CAST(min(ask_pr - bid_pr) FILTER (WHERE ask_pr >= bid_pr) AS DECIMAL(19,4)) AS min_spread,
       CAST(max(ask_pr - bid_pr) FILTER (WHERE ask_pr >= bid_pr) AS DECIMAL(19,4)) AS max_spread
FROM ({CORRECTED_QUOTES_SQL}) q GROUP BY trade_dt, symbol, exchange
"""

DAILY_OHLCV_SQL = f"""
SELECT trade_dt, symbol, exchange,
       arg_min(trade_pr, (event_tm, event_seq_nb)) AS open_pr, max(trade_pr) AS high_pr,
       min(trade_pr) AS low_pr, arg_max(trade_pr, (event_tm, event_seq_nb)) AS close_pr,
       CAST(sum(trade_size) AS BIGINT) AS volume, count(*) AS trades,
       CASE WHEN sum(trade_size) <> 0
            THEN CAST(sum(trade_pr * trade_size) AS DOUBLE) / sum(trade_size) END AS vwap
FROM ({CORRECTED_TRADES_SQL}) t GROUP BY trade_dt, symbol, exchange
"""

INTRADAY_MINUTE_BARS_SQL = f"""
SELECT trade_dt, symbol, exchange, date_trunc('minute', event_tm) AS minute_tm,
       arg_min(trade_pr, (event_tm, event_seq_nb)) AS open_pr, max(trade_pr) AS high_pr,
       min(trade_pr) AS low_pr, arg_max(trade_pr, (event_tm, event_seq_nb)) AS close_pr,
       CAST(sum(trade_size) AS BIGINT) AS volume, count(*) AS trades
FROM ({CORRECTED_TRADES_SQL}) t GROUP BY ALL
"""

DAILY_CLOSE_CHANGE_SQL = f"""
WITH d AS ({DAILY_CLOSE_SQL}),
p AS (SELECT trade_dt, symbol, exchange, close_pr,
             lag(trade_dt) OVER w AS prev_dt, lag(close_pr) OVER w AS prev_close_pr
      FROM d WINDOW w AS (PARTITION BY symbol, exchange ORDER BY trade_dt))
SELECT *, CAST(close_pr - prev_close_pr AS DECIMAL(19,4)) AS change,
       CASE WHEN prev_close_pr <> 0
            THEN 100.0 * CAST(close_pr - prev_close_pr AS DOUBLE) / CAST(prev_close_pr AS DOUBLE)
       END AS change_pct
FROM p
"""

TRADE_PRICE_OUTLIERS_SQL = f"""
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, trade_size, mov_avg_pr,
       (CAST(trade_pr AS DOUBLE) - mov_avg_pr) / mov_avg_pr AS deviation
FROM ({MOVING_AVERAGE_30M_SQL}) m
WHERE mov_avg_pr > 0 AND abs(CAST(trade_pr AS DOUBLE) - mov_avg_pr) / mov_avg_pr > 0.02
"""

EXCHANGE_DAY_ACTIVITY_SQL = f"""
WITH u AS (
  SELECT trade_dt, exchange, symbol, 1 AS is_trade, trade_pr, trade_size
  FROM ({CORRECTED_TRADES_SQL}) t
  UNION ALL
  SELECT trade_dt, exchange, symbol, 0, NULL, NULL FROM ({CORRECTED_QUOTES_SQL}) q)
SELECT trade_dt, exchange, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE is_trade = 1) AS trades,
       count(*) FILTER (WHERE is_trade = 0) AS quotes,
       CAST(coalesce(sum(trade_size), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(trade_pr * trade_size), 0) AS DECIMAL(38,4)) AS notional
FROM u GROUP BY trade_dt, exchange
"""

TOP_SYMBOLS_BY_VOLUME_SQL = f"""
WITH v AS (SELECT trade_dt, symbol, CAST(sum(trade_size) AS BIGINT) AS volume, count(*) AS trades
           FROM ({CORRECTED_TRADES_SQL}) t GROUP BY trade_dt, symbol)
SELECT trade_dt, CAST(row_number() OVER (PARTITION BY trade_dt
                                         ORDER BY volume DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, volume, trades
FROM v QUALIFY rank <= 10
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT trade_dt, exchange, partition AS rec_type, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(arrival_tm AS DATE) > trade_dt) AS late_rows,
       max(CAST(floor(epoch_us(arrival_tm - event_tm) / 1e6) AS BIGINT))
         FILTER (WHERE CAST(arrival_tm AS DATE) > trade_dt) AS max_delay_s
FROM tick_events
WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND arrival_tm IS NOT NULL
  AND event_tm IS NOT NULL
GROUP BY trade_dt, exchange, partition
HAVING count(*) FILTER (WHERE CAST(arrival_tm AS DATE) > trade_dt) > 0
"""

BATCH_INGEST_SUMMARY_SQL = """
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE partition = 'T') AS trades,
       count(*) FILTER (WHERE partition = 'Q') AS quotes,
       count(*) FILTER (WHERE partition = 'B') AS bad,
       count(DISTINCT trade_dt) AS trade_dates, min(arrival_tm) AS first_arrival_tm,
       max(arrival_tm) AS last_arrival_tm
FROM tick_events GROUP BY batch_id
"""

ACCEPTED_TRADES_SQL = """
SELECT trade_dt, arrival_tm, rec_type, symbol, event_tm, event_seq_nb, exchange, trade_pr,
       trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM tick_events WHERE partition = 'T'
"""

EXACT_DUPLICATE_REPORT_SQL = """
SELECT trade_dt, arrival_tm, rec_type, symbol, event_tm, event_seq_nb, exchange, trade_pr,
       trade_size, bid_pr, bid_size, ask_pr, ask_size, partition, batch_id, count(*) AS copies
FROM tick_events WHERE partition IN ('T', 'Q') GROUP BY ALL HAVING count(*) >= 2
"""

CROSS_EXCHANGE_KEY_OVERLAP_SQL = f"""
SELECT partition AS rec_type, trade_dt, symbol, event_tm, event_seq_nb,
       count(DISTINCT exchange) AS n_exchanges, list_sort(list(DISTINCT exchange)) AS exchanges
FROM ({_keyed()}) k GROUP BY ALL HAVING count(DISTINCT exchange) >= 2
"""

LATEST_VERSIONS_KEEP_TIES_SQL = f"""
SELECT trade_dt, arrival_tm, partition AS rec_type, symbol, event_tm, event_seq_nb, exchange,
       trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM ({_keyed()}) k
WINDOW key_w AS (PARTITION BY partition, trade_dt, symbol, exchange, event_tm, event_seq_nb)
QUALIFY arrival_tm = max(arrival_tm) OVER key_w OR max(arrival_tm) OVER key_w IS NULL
"""

LATEST_VERSIONS_DOCUMENTED_KEY_SQL = """
SELECT trade_dt, arrival_tm, partition AS rec_type, symbol, event_tm, event_seq_nb, exchange,
       trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM tick_events
WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL AND event_tm IS NOT NULL
  AND event_seq_nb IS NOT NULL
  AND ((partition = 'T' AND trade_pr IS NOT NULL)
       OR (partition = 'Q' AND bid_pr IS NOT NULL AND ask_pr IS NOT NULL))
QUALIFY row_number() OVER (
  PARTITION BY partition, trade_dt, symbol, event_tm, event_seq_nb
  ORDER BY arrival_tm DESC NULLS LAST,
           CASE WHEN partition = 'T' THEN trade_pr END DESC NULLS LAST,
           CASE WHEN partition = 'T' THEN trade_size END DESC NULLS LAST,
           CASE WHEN partition = 'Q' THEN bid_pr END DESC NULLS LAST,
           CASE WHEN partition = 'Q' THEN ask_pr END DESC NULLS LAST,
           CASE WHEN partition = 'Q' THEN bid_size END DESC NULLS LAST,
           CASE WHEN partition = 'Q' THEN ask_size END DESC NULLS LAST,
           exchange DESC NULLS LAST) = 1
"""

CORRECTION_AUDIT_SQL = f"""
WITH v AS (SELECT DISTINCT trade_dt, arrival_tm, partition AS rec_type, symbol, event_tm,
                           event_seq_nb, exchange, trade_pr, trade_size, bid_pr, bid_size, ask_pr,
                           ask_size
           FROM ({_keyed()}) k),
p AS (SELECT *, CASE WHEN rec_type = 'T' THEN trade_pr ELSE bid_pr END AS price,
             (rec_type = 'T' AND trade_pr IS NOT NULL)
               OR (rec_type = 'Q' AND bid_pr IS NOT NULL AND ask_pr IS NOT NULL) AS priced
      FROM v),
f AS (SELECT * FROM p QUALIFY row_number() OVER (
        PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm ASC NULLS LAST, price ASC NULLS LAST) = 1),
k AS (SELECT * FROM p WHERE priced QUALIFY row_number() OVER (
        PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC NULLS LAST,
                 CASE WHEN rec_type = 'T' THEN trade_pr ELSE bid_pr END DESC NULLS LAST,
                 CASE WHEN rec_type = 'T' THEN NULL ELSE ask_pr END DESC NULLS LAST,
                 CASE WHEN rec_type = 'T' THEN trade_size ELSE bid_size END DESC NULLS LAST,
                 CASE WHEN rec_type = 'T' THEN NULL ELSE ask_size END DESC NULLS LAST) = 1),
g AS (SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, count(*) AS versions,
             min(arrival_tm) AS first_arrival_tm, max(arrival_tm) AS last_arrival_tm
      FROM p GROUP BY ALL HAVING count(*) >= 2)
SELECT g.*, f.price AS first_pr, k.price AS final_pr
FROM g JOIN f USING (rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
LEFT JOIN k USING (rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
"""

CORRECTED_RECORDS_SQL = f"""
SELECT trade_dt, arrival_tm, 'T' AS rec_type, symbol, event_tm, event_seq_nb, exchange, trade_pr,
       trade_size, NULL::DECIMAL(18,4) AS bid_pr, NULL::BIGINT AS bid_size,
       NULL::DECIMAL(18,4) AS ask_pr, NULL::BIGINT AS ask_size
FROM ({CORRECTED_TRADES_SQL}) t
UNION ALL
SELECT trade_dt, arrival_tm, 'Q', symbol, event_tm, event_seq_nb, exchange, NULL, NULL, bid_pr,
       bid_size, ask_pr, ask_size
FROM ({CORRECTED_QUOTES_SQL}) q
"""

STAGED_MOVING_AVERAGE_SQL = f"""
SELECT trade_dt AS date, rec_type, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr
FROM ({MOVING_AVERAGE_30M_SQL}) m WHERE trade_dt = DATE '2024-03-06'
"""

PUBLISHED_TRADES_SQL = f"SELECT *, trade_dt AS date FROM ({CORRECTED_TRADES_SQL}) t"

ANALYTICAL_LOAD_SQL = f"""
SELECT *, trade_dt AS partition_date FROM ({ENRICHED_QUOTES_SQL}) e
WHERE trade_dt = DATE '2024-03-06'
"""

ANALYTICAL_BACKFILL_SQL = f"""
SELECT *, trade_dt AS partition_date FROM ({ENRICHED_QUOTES_SQL}) e
WHERE trade_dt BETWEEN DATE '2024-03-04' AND DATE '2024-03-29'
"""


# --- feed decoding ---------------------------------------------------------------------

_FIELDS = ["trade_dt", "arrival_tm", "rec_type", "symbol", "event_tm", "event_seq_nb", "exchange",
           "trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size"]
_KIND = {"trade_dt": "date", "arrival_tm": "ts", "rec_type": "text", "symbol": "text",
         "event_tm": "ts", "event_seq_nb": "int", "exchange": "text", "trade_pr": "price",
         "trade_size": "int", "bid_pr": "price", "bid_size": "int", "ask_pr": "price",
         "ask_size": "int"}
_PATTERN = {"date": r"\d{4}-\d{2}-\d{2}", "ts": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?",
            "int": r"-?\d+", "price": r"-?\d+(\.\d{1,4})?"}
_SQL_TYPE = {"date": "DATE", "ts": "TIMESTAMP", "int": "BIGINT", "price": "DECIMAL(18,4)"}
_TRADE = ["trade_pr", "trade_size"]
_QUOTE = ["bid_pr", "bid_size", "ask_pr", "ask_size"]
_HEADER = _FIELDS[:7]


def _typed(x: str, kind: str) -> str:
    if kind == "text":
        return x
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '{_PATTERN[kind]}') "
            f"THEN TRY_CAST({t} AS {_SQL_TYPE[kind]}) END")


def _blank(x: str, kind: str) -> str:
    if kind == "text":
        return f"({x} IS NULL OR {x} = '')"
    return f"({x} IS NULL OR regexp_replace({x}, '^\\s+|\\s+$', '', 'g') = '')"


def _route(text_sql: str) -> str:
    """Typed, routed rows from a query with ``ok`` and ``s_<field>`` text columns."""
    def any_of(parts: list[str]) -> str:
        return "(" + " OR ".join(parts) + ")"

    tf, qf = _HEADER + _TRADE, _HEADER + _QUOTE
    miss_t = any_of([_blank(f"s_{f}", _KIND[f]) for f in tf])
    miss_q = any_of([_blank(f"s_{f}", _KIND[f]) for f in qf])
    bad_t = any_of([f"v_{f} IS NULL" for f in tf if _KIND[f] != "text"])
    bad_q = any_of([f"v_{f} IS NULL" for f in qf if _KIND[f] != "text"])
    typed = ", ".join(f"{_typed('s_' + f, _KIND[f])} AS v_{f}" for f in _FIELDS)
    tag = "coalesce(s_rec_type, '')"
    reason = f"""CASE WHEN NOT ok THEN 'malformed'
      WHEN {tag} NOT IN ('T', 'Q') THEN 'unknown_type'
      WHEN ({tag} = 'T' AND {miss_t}) OR ({tag} = 'Q' AND {miss_q}) THEN 'missing_field'
      WHEN ({tag} = 'T' AND {bad_t}) OR ({tag} = 'Q' AND {bad_q}) THEN 'bad_value' END"""
    cols = []
    for f in _FIELDS:
        cond = "r IS NULL"
        if f in _TRADE:
            cond += " AND s_rec_type = 'T'"
        elif f in _QUOTE:
            cond += " AND s_rec_type = 'Q'"
        cols.append(f"CASE WHEN {cond} THEN v_{f} END AS {f}")
    return f"""
SELECT line_id, file_path, line_no, landed_tm, value, {", ".join(cols)},
       CASE WHEN r IS NULL THEN s_rec_type ELSE 'B' END AS partition,
       CASE WHEN r IS NOT NULL THEN value END AS raw, r AS reject_reason
FROM (SELECT *, {reason} AS r FROM (SELECT *, {typed} FROM ({text_sql}) x) y) z
"""


def _csv_text() -> str:
    cols = [f"CASE WHEN ok THEN f[{i}] END AS s_{n}" for i, n in enumerate(_HEADER, start=1)]
    cols += [f"CASE WHEN ok AND f[3] = 'T' THEN f[{i}] END AS s_{n}"
             for i, n in enumerate(_TRADE, start=8)]
    cols += [f"CASE WHEN ok AND f[3] = 'Q' THEN f[{i}] END AS s_{n}"
             for i, n in enumerate(_QUOTE, start=8)]
    return f"""
SELECT *, {", ".join(cols)}
FROM (SELECT *, len(f) AS n_fields, len(f) >= 3 AS ok
      FROM (SELECT *, string_split(value, ',') AS f FROM csv_lines) a) b
"""


# JSON feed keys and the event field each one fills.
_JSON_KEYS = {"trade_dt": "trade_dt", "file_tm": "arrival_tm", "event_type": "rec_type",
              "symbol": "symbol", "event_tm": "event_tm", "event_seq_nb": "event_seq_nb",
              "exchange": "exchange", "price": "trade_pr", "size": "trade_size",
              "bid_pr": "bid_pr", "bid_size": "bid_size", "ask_pr": "ask_pr",
              "ask_size": "ask_size"}


def _json_text() -> str:
    cols = []
    for key, f in _JSON_KEYS.items():
        x = f"json_extract_string(j, '$.\"{key}\"')"
        if f in _TRADE:
            cols.append(f"CASE WHEN ok AND {x.replace(key, 'event_type')} = 'T' THEN {x} END AS s_{f}")
        elif f in _QUOTE:
            cols.append(f"CASE WHEN ok AND {x.replace(key, 'event_type')} = 'Q' THEN {x} END AS s_{f}")
        else:
            cols.append(f"CASE WHEN ok THEN {x} END AS s_{f}")
    return f"""
SELECT *, {", ".join(cols)}
FROM (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END::JSON AS j FROM json_lines) v) a
"""


INGEST_CSV_SQL = _route(_csv_text())
INGEST_JSON_SQL = _route(_json_text())

_ACCEPTED = ", ".join(_FIELDS + ["partition", "raw", "reject_reason"])

INGESTED_CSV_SQL = f"SELECT line_id, {_ACCEPTED} FROM ({INGEST_CSV_SQL}) c"
INGESTED_JSON_SQL = f"SELECT line_id, {_ACCEPTED} FROM ({INGEST_JSON_SQL}) j"

ROUTED_LINES_SQL = f"""
SELECT 'csv' AS feed, * FROM ({INGEST_CSV_SQL}) c
UNION ALL
SELECT 'json' AS feed, * FROM ({INGEST_JSON_SQL}) j
"""

MERGED_FEED_EVENTS_SQL = f"SELECT feed, line_id, {_ACCEPTED} FROM ({ROUTED_LINES_SQL}) r"

BAD_RECORDS_SQL = f"""
SELECT feed, line_id, file_path, line_no, raw, reject_reason FROM ({ROUTED_LINES_SQL}) r
WHERE partition = 'B'
"""

_DATE_PART = ("CASE WHEN regexp_full_match(split_part(file_path, '/', 2), '\\d{4}-\\d{2}-\\d{2}') "
              "THEN TRY_CAST(split_part(file_path, '/', 2) AS DATE) END")


def _part(i: int) -> str:
    return (f"CASE WHEN len(string_split(file_path, '/')) >= {i} "
            f"THEN string_split(file_path, '/')[{i}] END")


REJECT_REASON_SUMMARY_SQL = f"""
WITH r AS (SELECT feed, {_DATE_PART} AS feed_date, {_part(3)} AS feed_exchange, reject_reason
           FROM ({ROUTED_LINES_SQL}) x),
n AS (SELECT feed, feed_date, feed_exchange, count(*) AS lines FROM r GROUP BY ALL)
SELECT b.feed, b.feed_date, b.feed_exchange, b.reject_reason, b.bad_lines, n.lines
FROM (SELECT feed, feed_date, feed_exchange, reject_reason, count(*) AS bad_lines
      FROM r WHERE reject_reason IS NOT NULL GROUP BY ALL) b
JOIN n ON n.feed = b.feed AND n.feed_date IS NOT DISTINCT FROM b.feed_date
      AND n.feed_exchange IS NOT DISTINCT FROM b.feed_exchange
"""

FEED_FILE_QUALITY_SQL = f"""
SELECT file_path, feed, max(landed_tm) AS landed_tm, count(*) AS lines,
       count(*) FILTER (WHERE partition = 'T') AS trades,
       count(*) FILTER (WHERE partition = 'Q') AS quotes,
       count(*) FILTER (WHERE partition = 'B') AS bad_lines,
       count(*) - count(DISTINCT value) AS duplicate_lines
FROM ({ROUTED_LINES_SQL}) r GROUP BY file_path, feed
"""

FEED_LINE_SCAN_SQL = f"""
SELECT {_part(1)} AS feed_format, {_DATE_PART} AS feed_date, {_part(3)} AS feed_exchange,
       {_part(4)} AS file_name, line_id, line_no, landed_tm, value
FROM (SELECT * FROM csv_lines UNION ALL SELECT * FROM json_lines) l
"""

DECODE_CSV_EVENTS_SQL = f"""
SELECT line_id, CAST(n_fields AS INTEGER) AS n_fields,
       {", ".join(f"s_{f} AS {f}" for f in _FIELDS)}
FROM ({_csv_text()}) c
"""

REJECT_COUNTS_SQL = f"""
SELECT feed, reject_reason, count(*) AS bad_lines FROM ({BAD_RECORDS_SQL}) b GROUP BY ALL
"""

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT trade_dt, arrival_tm, rec_type, symbol, event_tm, event_seq_nb, exchange,
       trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size, partition
FROM tick_events WHERE partition IN ('T', 'Q')
"""

LATEST_TRADE_SQL = f"""
SELECT symbol, exchange, trade_dt, event_tm, event_seq_nb, trade_pr, trade_size
FROM ({CORRECTED_TRADES_SQL}) t
QUALIFY row_number() OVER (PARTITION BY symbol, exchange
                           ORDER BY trade_dt DESC, event_tm DESC, event_seq_nb DESC) = 1
"""

TRADE_VS_NBBO_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}), t AS ({CORRECTED_TRADES_SQL}),
q1 AS (SELECT * FROM q QUALIFY row_number() OVER (
         PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1),
ex AS (SELECT DISTINCT trade_dt, symbol, exchange AS ex FROM q),
probe AS (SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr,
                 t.trade_size, ex.ex
          FROM t LEFT JOIN ex ON ex.trade_dt = t.trade_dt AND ex.symbol = t.symbol),
standing AS (
  SELECT p.*, s.bid_pr, s.bid_size, s.ask_pr, s.ask_size, s.event_tm IS NOT NULL AS has
  FROM probe p ASOF LEFT JOIN q1 s
    ON s.trade_dt = p.trade_dt AND s.symbol = p.symbol AND s.exchange = p.ex
   AND p.event_tm >= s.event_tm),
agg AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, trade_size,
         count(*) FILTER (WHERE has) AS n_exchanges,
         max(bid_pr) FILTER (WHERE has AND bid_size > 0) AS best_bid_pr,
         min(ask_pr) FILTER (WHERE has AND ask_size > 0) AS best_ask_pr
  FROM standing GROUP BY ALL),
named AS (
  SELECT a.*,
         (SELECT min(s.ex) FROM standing s WHERE s.trade_dt = a.trade_dt AND s.symbol = a.symbol
            AND s.exchange = a.exchange AND s.event_tm = a.event_tm
            AND s.event_seq_nb = a.event_seq_nb AND s.has AND s.bid_size > 0
            AND s.bid_pr = a.best_bid_pr) AS best_bid_exchange,
         (SELECT min(s.ex) FROM standing s WHERE s.trade_dt = a.trade_dt AND s.symbol = a.symbol
            AND s.exchange = a.exchange AND s.event_tm = a.event_tm
            AND s.event_seq_nb = a.event_seq_nb AND s.has AND s.ask_size > 0
            AND s.ask_pr = a.best_ask_pr) AS best_ask_exchange
  FROM agg a)
SELECT *, CASE WHEN best_bid_pr IS NULL OR best_ask_pr IS NULL THEN NULL
               WHEN trade_pr > best_bid_pr AND trade_pr < best_ask_pr THEN 'inside'
               WHEN trade_pr = best_bid_pr THEN 'at_bid'
               WHEN trade_pr = best_ask_pr THEN 'at_ask'
               ELSE 'outside' END AS position
FROM named
"""

QUOTE_MID_PRICE_BARS_SQL = f"""
SELECT trade_dt, symbol, exchange, date_trunc('minute', event_tm) AS minute_tm,
       arg_min(CAST((bid_pr + ask_pr) / 2 AS DECIMAL(19,5)), (event_tm, event_seq_nb)) AS open_mid,
       max(CAST((bid_pr + ask_pr) / 2 AS DECIMAL(19,5))) AS high_mid,
       min(CAST((bid_pr + ask_pr) / 2 AS DECIMAL(19,5))) AS low_mid,
       arg_max(CAST((bid_pr + ask_pr) / 2 AS DECIMAL(19,5)), (event_tm, event_seq_nb)) AS close_mid,
       count(*) AS quotes,
       CAST(sum(ask_pr - bid_pr) FILTER (WHERE ask_pr >= bid_pr) AS DOUBLE)
         / count(*) FILTER (WHERE ask_pr >= bid_pr) AS avg_spread
FROM ({CORRECTED_QUOTES_SQL}) q GROUP BY ALL
"""


def restated_quotes_sql(cutoff: str = "2024-03-18 00:00:00") -> str:
    """Enriched quotes of the dates that rows arriving at or after ``cutoff`` change."""
    early = f"(SELECT * FROM tick_events WHERE arrival_tm < TIMESTAMP '{cutoff}')"
    before_t = CORRECTED_TRADES_SQL.replace("FROM tick_events", f"FROM {early}")
    before_q = CORRECTED_QUOTES_SQL.replace("FROM tick_events", f"FROM {early}")
    return f"""
WITH b_t AS ({before_t}), b_q AS ({before_q}),
a_t AS ({CORRECTED_TRADES_SQL}), a_q AS ({CORRECTED_QUOTES_SQL}),
td AS (SELECT trade_dt FROM (SELECT * FROM b_t EXCEPT SELECT * FROM a_t
                             UNION ALL (SELECT * FROM a_t EXCEPT SELECT * FROM b_t))),
qd AS (SELECT trade_dt FROM (SELECT * FROM b_q EXCEPT SELECT * FROM a_q
                             UNION ALL (SELECT * FROM a_q EXCEPT SELECT * FROM b_q))),
aff AS (SELECT trade_dt FROM td UNION SELECT trade_dt FROM qd UNION SELECT trade_dt + 1 FROM td)
SELECT e.*, e.trade_dt AS partition_date FROM ({ENRICHED_QUOTES_SQL}) e
WHERE e.trade_dt IN (SELECT trade_dt FROM aff)
"""


RESTATED_QUOTES_SQL = restated_quotes_sql()

# Accepted events decoded from both feeds, in the event-store layout.
FEED_EVENTS_SQL = f"SELECT {', '.join(_FIELDS)}, partition FROM ({ROUTED_LINES_SQL}) r"

DAILY_RUN_SQL = f"""
SELECT *, trade_dt AS partition_date
FROM ({ENRICHED_QUOTES_SQL.replace("FROM tick_events", f"FROM ({FEED_EVENTS_SQL}) fe")}) e
WHERE trade_dt = DATE '2024-03-06'
"""


def _conformed(text_sql: str, feed: str) -> str:
    cols = ", ".join(f"{_typed('s_' + f, _KIND[f])} AS {f}" for f in _FIELDS)
    return f"SELECT '{feed}' AS feed, line_id, {cols} FROM ({text_sql}) x"


CONFORMED_EVENTS_SQL = f"""
{_conformed(_csv_text(), 'csv')}
UNION ALL
{_conformed(_json_text(), 'json')}
"""

QUOTE_TIME_WEIGHTED_SPREAD_SQL = f"""
WITH q AS (SELECT *, lead(event_tm) OVER (PARTITION BY trade_dt, symbol, exchange
                                          ORDER BY event_tm, event_seq_nb) AS next_tm
           FROM ({CORRECTED_QUOTES_SQL}) c),
w AS (SELECT *, CASE WHEN ask_pr >= bid_pr AND next_tm IS NOT NULL
                     THEN epoch_us(next_tm - event_tm) / 1e6 END AS weight
      FROM q)
SELECT trade_dt, symbol, exchange, count(*) AS quotes, sum(weight) AS standing_seconds,
       CASE WHEN sum(weight) > 0
            THEN sum(weight * CAST(ask_pr - bid_pr AS DOUBLE)) / sum(weight) END
         AS time_weighted_spread
FROM w GROUP BY ALL
"""


def _as_known(runs: str, condition: str) -> str:
    """Enriched quotes of every run, each from the events that had arrived by then.

    A run's events get exchange names of their own, so that the runs don't mix.
    """
    known = f"""
(SELECT e.* REPLACE (exchange || '@' || CAST(run_dt AS VARCHAR) AS exchange)
 FROM tick_events e JOIN ({runs}) r
   ON e.arrival_tm < run_dt + INTERVAL 17 HOUR AND {condition}) known_events"""
    return f"""
SELECT * REPLACE (exchange[:-12] AS exchange), CAST(exchange[-10:] AS DATE) AS run_dt
FROM ({ENRICHED_QUOTES_SQL.replace("FROM tick_events", "FROM " + known)}) enriched"""


SCHEDULED_LOADS_SQL = f"""
SELECT * EXCLUDE (run_dt), trade_dt AS partition_date FROM ({_as_known(
    "SELECT DISTINCT trade_dt AS run_dt FROM tick_events WHERE partition IN ('T', 'Q')",
    "trade_dt BETWEEN run_dt - 1 AND run_dt")}) k
WHERE trade_dt = run_dt
"""

QUOTE_CHANGES_SQL = f"""
WITH states AS (
  SELECT *, lag({{'close': close_pr, 'bid': bid_pr, 'bids': bid_size, 'ask': ask_pr, 'asks': ask_size,
                 'trade': last_trade_pr}}) OVER w AS old,
         lag(last_mov_avg_pr) OVER w AS old_average, row_number() OVER w AS nth
  FROM ({_as_known("SELECT DISTINCT CAST(arrival_tm + INTERVAL 7 HOUR AS DATE) AS run_dt FROM tick_events", "true")}) k
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY run_dt))
SELECT * EXCLUDE (old, old_average, nth), CASE WHEN nth = 1 THEN 'added' ELSE 'changed' END AS change
FROM states
WHERE nth = 1 OR (close_pr, bid_pr, bid_size, ask_pr, ask_size, last_trade_pr)
    IS DISTINCT FROM (old.close, old.bid, old.bids, old.ask, old.asks, old.trade)
  OR (last_mov_avg_pr IS NULL) <> (old_average IS NULL) OR abs(last_mov_avg_pr - old_average) > 0.0000001
"""

CROSSED_MARKET_EPISODES_SQL = f"""
WITH n AS (SELECT DISTINCT trade_dt, symbol, event_tm, best_bid_pr - best_ask_pr AS gap
           FROM ({NATIONAL_BEST_BID_OFFER_SQL}) b
           QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, event_tm ORDER BY exchange) = 1),
s AS (SELECT *, coalesce(gap > 0, false) AS crossed, lead(event_tm) OVER w AS next_tm,
             row_number() OVER w - row_number() OVER (PARTITION BY trade_dt, symbol, coalesce(gap > 0, false)
                                                      ORDER BY event_tm) AS run
      FROM n WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm))
SELECT trade_dt, symbol, min(event_tm) AS start_tm,
       CASE WHEN count(next_tm) = count(*) THEN max(next_tm) END AS end_tm, count(*) AS instants, max(gap) AS max_gap_pr
FROM s WHERE crossed GROUP BY trade_dt, symbol, run
"""

MOVING_AVERAGE_CROSSINGS_SQL = f"""
WITH m AS (SELECT *, sign(trade_pr * count(*) OVER w - sum(trade_pr) OVER w) AS side FROM ({MOVING_AVERAGE_30M_SQL}) a
           WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
                        RANGE BETWEEN INTERVAL 1800 SECOND PRECEDING AND CURRENT ROW))
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr,
       CASE WHEN side > 0 THEN 'up' ELSE 'down' END AS direction
FROM m WHERE side <> 0
QUALIFY lag(side) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, event_seq_nb) <> side
"""


def _mid_at(time: str) -> str:
    return f"""(SELECT max_by(bid_pr + ask_pr, (q.event_tm, q.event_seq_nb)) FROM q
                WHERE q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange
                  AND q.event_tm <= {time})"""


TRADE_SIGN_IMBALANCE_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}), t AS ({CORRECTED_TRADES_SQL}),
s AS (SELECT trade_dt, symbol, exchange, date_trunc('minute', event_tm) AS minute_tm, coalesce(trade_size, 0) AS size,
             coalesce(sign(2 * trade_pr - {_mid_at("t.event_tm")}), 0) AS side FROM t)
SELECT trade_dt, symbol, exchange, minute_tm, coalesce(sum(size) FILTER (side > 0), 0) AS buy_volume,
       coalesce(sum(size) FILTER (side < 0), 0) AS sell_volume,
       coalesce(sum(size) FILTER (side = 0), 0) AS unsigned_volume,
       CAST(sum(size * side) AS DOUBLE) / nullif(sum(size * abs(side)), 0) AS imbalance
FROM s GROUP BY ALL
"""

TRADE_COST_BREAKDOWN_SQL = f"""
WITH q AS ({CORRECTED_QUOTES_SQL}), t AS ({CORRECTED_TRADES_SQL}),
m AS (SELECT *, {_mid_at("t.event_tm")} AS now, {_mid_at("t.event_tm + INTERVAL 300 SECOND")} AS later
      FROM t WHERE trade_size > 0),
c AS (SELECT *, sign(2 * trade_pr - now) AS side FROM m WHERE now IS NOT NULL)
SELECT trade_dt, symbol, exchange, count(*) AS trades, sum(trade_size) AS volume,
       CAST(sum(side * (2 * trade_pr - now) * trade_size) AS DOUBLE) / sum(trade_size) AS effective_spread,
       CAST(sum(side * (later - now) * trade_size) AS DOUBLE) / sum(trade_size) AS price_impact,
       CAST(sum(side * (2 * trade_pr - later) * trade_size) AS DOUBLE) / sum(trade_size) AS realized_spread
FROM c GROUP BY ALL
"""

REALIZED_VOLATILITY_SQL = f"""
WITH p AS (SELECT trade_dt, symbol, exchange, time_bucket(INTERVAL 5 MINUTE, event_tm) AS start_tm,
                  CAST(max_by(trade_pr, (event_tm, event_seq_nb)) AS DOUBLE) AS price
           FROM ({CORRECTED_TRADES_SQL}) t WHERE trade_pr > 0 GROUP BY ALL),
r AS (SELECT *, ln(price) - ln(lag(price) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY start_tm)) AS r FROM p)
SELECT trade_dt, symbol, exchange, count(r) AS returns, sqrt(sum(r * r)) AS volatility FROM r GROUP BY ALL
"""

FEED_SEQUENCE_GAPS_SQL = f"""
WITH n AS (SELECT trade_dt, exchange, event_seq_nb, min(event_tm) AS first_tm, max(event_tm) AS last_tm
           FROM ({ROUTED_LINES_SQL}) r WHERE partition IN ('T', 'Q') GROUP BY ALL),
p AS (SELECT *, lead(event_seq_nb) OVER w AS next_seq_nb, lead(first_tm) OVER w AS next_tm
      FROM n WINDOW w AS (PARTITION BY trade_dt, exchange ORDER BY event_seq_nb))
SELECT trade_dt, exchange, event_seq_nb AS last_seq_nb, next_seq_nb,
       CAST(next_seq_nb AS HUGEINT) - event_seq_nb - 1 AS missing, last_tm, next_tm
FROM p WHERE missing > 0
"""
