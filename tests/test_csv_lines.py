"""The CSV line scanner on hand-made lines (the order values are made up for the test)."""

import datetime

from scrubline.sources.csv_lines import HEADER, classify_lines, good_rows, line_counts

LOADED = datetime.datetime(2024, 1, 2, 3, 4, 5)


def scan(spark, lines):
    rows = [("f.csv", i + 1, text, LOADED) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string, loaded_at timestamp_ntz")
    return classify_lines(df)


def test_fields_quotes_and_null_tokens(spark):
    lines = [
        HEADER,
        'ORD-1,2024-01-05,North,"Cable, USB-C 2M",Ann,2.0,10.50,Pending,5.0,4.1',
        'ORD-2,2024-01-05," south ","Arm 27""",NA,1.0,-3,"None",0,',
        "ORD-3,,West,Phone,n/a,#N/A,<NA>,NULL,nan,NaN",
        "",
        HEADER,
    ]
    out = {r["line_no"]: r for r in scan(spark, lines).collect()}
    assert [out[i]["kind"] for i in range(1, 7)] == ["skipped", "good", "good", "good", "skipped", "skipped"]
    assert out[2]["product"] == "Cable, USB-C 2M"
    assert (out[3]["region"], out[3]["product"], out[3]["sales_rep"], out[3]["status"]) == (
        " south ", 'Arm 27"', None, None)
    assert out[3]["customer_rating"] is None
    assert all(out[4][c] is None for c in ("date", "sales_rep", "quantity", "revenue", "status",
                                           "discount_pct", "customer_rating"))


def test_an_empty_first_field_is_a_null_order_id(spark):
    lines = [",2024-01-05,North,Laptop,Ann,2.0,10.5,Pending,5.0,4.1", ",,,,,,,,,", '"",2024-01-05,North,"a,b",Ann,2.0,10.5,Pending,5.0,4.1']
    out = scan(spark, lines).orderBy("line_no").collect()
    assert [(r["kind"], r["order_id"], r["date"], r["product"]) for r in out] == [
        ("good", None, "2024-01-05", "Laptop"), ("good", None, None, None), ("good", None, "2024-01-05", "a,b")]


def test_bad_lines_carry_a_reason(spark):
    lines = [
        'ORD-4,2024-01-05,North,"Laptop,Ann,1.0,1.0,Pending,1.0,1.0',
        "ORD-5,2024-01-05,North,Laptop,Ann,1.0,1,234.50,Pending,1.0,1.0",
        "ORD-6,2024-01-05,North,Laptop,Ann,1.0,12a,Pending,1.0,1.0",
        "ORD-7,2024-01-05,North,Laptop,Ann,1.0,1.0,Pending,1.0",
        "ORD-8,2024-01-05,North,Laptop,Ann, 1.0,1.0,Pending,1.0,1.0",
    ]
    reasons = [r["reason"] for r in scan(spark, lines).orderBy("line_no").collect()]
    assert reasons == ["unclosed_quote", "field_count", "bad_number", "field_count", "bad_number"]


def test_good_rows_are_typed_and_counted(spark):
    lines = [HEADER, "ORD-1,2024-01-05,North,Laptop,Ann,2.0,10.5,Pending,5.0,4.1",
             "ORD-1,2024-01-05,North,Laptop,Ann,2.0,10.5,Pending,5.0,4.1", "bad,line"]
    classified = scan(spark, lines)
    good = good_rows(classified).collect()
    assert len(good) == 2 and good[0]["quantity"] == 2.0 and good[0]["discount_pct"] == 5.0
    counts = line_counts(classified).first()
    assert (counts["good_lines"], counts["bad_lines"], counts["skipped_lines"]) == (2, 1, 1)
