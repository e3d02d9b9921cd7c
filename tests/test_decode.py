from decimal import Decimal

from tapeline.operators.decode import decode_json, ingest_lines
from tests.golden import CSV_LINES, JSON_LINES, lines_frame


def _route(spark, lines, fmt):
    rows = ingest_lines(lines_frame(spark, lines, fmt), fmt).orderBy("line_id").collect()
    return rows


def test_golden_reject_reasons(spark):
    csv = _route(spark, CSV_LINES, "csv")
    assert [r["reject_reason"] for r in csv[12:]] == [
        "unknown_type", "missing_field", "bad_value", "malformed"]
    assert all(r["raw"] == v for r, v in zip(csv[12:], CSV_LINES[12:]))
    jsn = _route(spark, JSON_LINES, "json")
    assert [r["reject_reason"] for r in jsn] == [
        None, None, "unknown_type", "missing_field", "malformed"]
    assert jsn[1]["bid_pr"] == Decimal("10.2000")


def test_csv_edge_lines(spark):
    # Made-up feed lines exercising the parsing rules.
    base = "2024-03-04,2024-03-04 10:00:00,T,ABCD,2024-03-04 09:59:59.123456,7,XEX"
    lines = [
        "",                                   # blank
        "trade_dt,arrival_tm,rec_type,symbol",  # header
        base + ",12.5,100,extra,fields",      # extra fields are ignored
        base.replace(",T,", ",t,") + ",12.5,100",  # lower-case tag
        base + ", 12.5,100\r",                # leading space, CRLF ending
        base + ",12.50001,100",               # too many decimals
        base + ",12.5,",                      # empty size
        base + ",12.5,1.5",                   # fractional size
        "2024-02-30" + base[10:] + ",12.5,100",  # impossible date
        base.replace("09:59:59", "25:00:00") + ",12.5,100",  # impossible time
        base + ",12.5",                       # too few fields for a trade
        "a,b",                                # under three fields
    ]
    rows = _route(spark, lines, "csv")
    assert [r["reject_reason"] for r in rows] == [
        "malformed", "unknown_type", None, "unknown_type", None, "bad_value", "missing_field",
        "bad_value", "bad_value", "bad_value", "missing_field", "malformed"]
    ok = rows[4]
    assert ok["trade_pr"] == Decimal("12.5000") and ok["trade_size"] == 100
    assert ok["partition"] == "T" and ok["raw"] is None and ok["bid_pr"] is None
    assert str(rows[2]["event_tm"]) == "2024-03-04 09:59:59.123456"


def test_json_edge_lines(spark):
    # Made-up feed lines exercising the parsing rules.
    head = ('"trade_dt":"2024-03-04","file_tm":"2024-03-04 10:00:00","symbol":"ABCD",'
            '"event_tm":"2024-03-04 09:59:59","event_seq_nb":7,"exchange":"XEX"')
    lines = [
        "{" + head + ',"event_type":"T","price":12.50,"size":100}',
        "  {" + head + ',"event_type":"T","price":"12.5","size":"100","note":"\\u00e9t\\u00e9"}  ',
        "{" + head + ',"event_type":"T","price":12.5,"size":100.5}',
        "{" + head + ',"event_type":"T","price":12.5,"size":true}',
        "{" + head + ',"event_type":"T","price":null,"size":100}',
        "{" + head + ',"event_type":"T","price":"","size":100}',
        "{" + head + ',"event_type":"t","price":12.5,"size":100}',
        "[1, 2]",
        "42",
        "",
        "{" + head,
    ]
    rows = _route(spark, lines, "json")
    assert [r["reject_reason"] for r in rows] == [
        None, None, "bad_value", "bad_value", "missing_field", "missing_field", "unknown_type",
        "malformed", "malformed", "malformed", "malformed"]
    assert rows[0]["trade_pr"] == rows[1]["trade_pr"] == Decimal("12.5000")
    text = decode_json(lines_frame(spark, lines[:3], "json")).orderBy("line_id").collect()
    assert [r["trade_pr"] for r in text] == ["12.50", "12.5", "12.5"]
    assert [r["trade_size"] for r in text] == ["100", "100", "100.5"]
    assert all(r["is_object"] for r in text)


def test_same_event_in_both_formats_decodes_alike(spark):
    csv = "2024-03-04,2024-03-04 10:00:00,Q,ABCD,2024-03-04 09:59:59.5,7,XEX,9.99,100,10.01,0"
    jsn = ('{"trade_dt":"2024-03-04","file_tm":"2024-03-04 10:00:00","event_type":"Q",'
           '"symbol":"ABCD","event_tm":"2024-03-04 09:59:59.5","event_seq_nb":7,"exchange":"XEX",'
           '"bid_pr":9.99,"bid_size":100,"ask_pr":10.01,"ask_size":0}')
    cols = ["trade_dt", "arrival_tm", "rec_type", "symbol", "event_tm", "event_seq_nb",
            "exchange", "trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size",
            "partition"]
    a = ingest_lines(lines_frame(spark, [csv], "csv"), "csv").select(*cols).collect()
    b = ingest_lines(lines_frame(spark, [jsn], "json"), "json").select(*cols).collect()
    assert a == b and a[0]["partition"] == "Q"


def test_json_lines_hold_exactly_one_object(spark):
    # Lines made up for the test: text after or before the object, several objects, deep nesting.
    event = '{"event_type":"T","price":12.50,"size":1e2}'
    deep = '{"x":' + '[{"price":9.75,"y":' * 8 + "1" + "}]" * 8 + ',"event_type":"T","price":12.50}'
    good = [event, f" {event}\t", deep, '{"note":"] } , {","event_type":"T","price":12.50}']
    bad = [event + "] junk }", event + '] [{"x":1}', event + event, f"{event},{event}", event + "}", "[" + event + "]",
           event + ',{"_end":"1"}] }', "{", "", "7", "null"]
    rows = decode_json(lines_frame(spark, good + bad, "json")).orderBy("line_id").collect()
    assert [r.is_object for r in rows] == [True] * len(good) + [False] * len(bad)
    assert {r.trade_pr for r in rows[:len(good)]} == {"12.50"}
    assert rows[0].trade_size == "1e2"


def test_floats_keep_their_text(spark):
    """Also where a reader that goes through doubles could not give it back."""
    texts = {'{"price":12.50,"size":1e999}': ("12.50", "1e999"),
             r'{"symbol":"a\":1.5,", "price" : -0.10 ,"size":"2.0"}': ("-0.10", "2.0"),
             '{"price":1.50,"size":{"price":2.0},"price":3.00}': ("3.00", '{"price":2.0}'),
             '{"price":01.50,"size":1.0}': (None, None)}
    lines = spark.createDataFrame([(t.replace("{", '{"event_type":"T",', 1),) for t in texts], "value string")
    found = [(r.trade_pr, r.trade_size) for r in decode_json(lines).collect()]
    assert found == list(texts.values())
