"""Feed-line parsing on made-up lines, including malformed ones."""

from estateprep.sources.feed import FEED_HEADER, accepted_rows, classify_lines, ingest_feed, rejected_lines

# Invented feed lines; addresses and ids are not real.
LINES = [
    (1, "﻿" + FEED_HEADER),
    (2, '101,sold,"$172,200",3,2,0.26,"12 Elm St, Unit 5",Springfield,Ohio, 08431,1500,2019-02-30'),
    (3, "102,for_sale,,2,,,\"A \"\"quoted\"\" street\",Town ,Iowa,50490,,\r"),
    (4, ""),
    (5, "   "),
    (6, FEED_HEADER),
    (7, "103,sold,250000,4br,2,0.1,1 Main St,City,State,12345,900,"),
    (8, "104,sold,250000,3,2,0.1,1 Main St"),
    (9, "105,sold,250000,3,2,0.1,1 Main St, Apt 2,City,State,12345,900,"),
    (10, "1.5,sold,250000,3,2,0.1,1 Main St,City,State,12345,900,"),
    (11, '106,sold,250000,3,2,0.1,1 "Main" St,City,State,12345,900,'),
    (12, ",,,,,,,,,,,"),
    (13, "107,sold,1e5,-2,+1.5,2E-3,x,y,z,00601,12.0,2020-01-01\r"),
]


def _lines(spark):
    return spark.createDataFrame([("f.csv", n, l) for n, l in LINES], "feed_file string, line_no int, line string")


def test_accepted_rows_are_typed_and_untrimmed(spark):
    rows = {r["line_no"]: r for r in accepted_rows(classify_lines(_lines(spark))).collect()}
    assert sorted(rows) == [2, 3, 12, 13]
    r = rows[2]
    assert (r["brokered_by"], r["price"], r["bed"], r["street"], r["zip_code"], r["prev_sold_date"]) == (
        101, "$172,200", 3.0, "12 Elm St, Unit 5", " 08431", "2019-02-30")
    r = rows[3]
    assert (r["price"], r["bath"], r["acre_lot"], r["street"], r["city"], r["house_size"], r["prev_sold_date"]) == (
        None, None, None, 'A "quoted" street', "Town ", None, None)
    assert all(rows[12][c] is None for c in ("brokered_by", "status", "price", "prev_sold_date"))
    r = rows[13]
    assert (r["bed"], r["bath"], r["acre_lot"], r["house_size"], r["prev_sold_date"]) == (-2.0, 1.5, 0.002, 12.0, "2020-01-01")


def test_rejects_have_reasons_and_stored_text(spark):
    rows = {r["line_no"]: r for r in rejected_lines(classify_lines(_lines(spark))).collect()}
    assert {n: r["reason"] for n, r in rows.items()} == {
        7: "bad_number", 8: "field_count", 9: "field_count", 10: "bad_number", 11: "field_count"}
    assert rows[8]["line"] == dict(LINES)[8]


def test_ingest_writes_both_outputs_once(spark, scratch):
    accepted, rejected = ingest_feed(spark, _lines(spark), f"{scratch}/listings", f"{scratch}/quarantine")
    assert accepted.count() == 4 and rejected.count() == 5


def test_quoted_fields_may_be_very_long(spark):
    # An invented line with a street of 100,000 characters.
    line = ",sold,1,2,1,," + '"' + "a,b " * 25_000 + '"' + ",c,s,00601,900,"
    lines = spark.createDataFrame([("f", 2, line)], "feed_file string, line_no int, line string")
    assert classify_lines(lines).select("reason").first()["reason"] is None
