import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from salescope.sources.csv_ingest import FIELDS, HEADER, MISSING_TOKENS, parse_lines
from salescope.sources.schemas import ORDER_CSV_LINES_SCHEMA


def split_fields(text: str) -> list[str]:
    """Independent character-by-character reading of one line (quoted fields end at a comma)."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    closed = j + 1 == n or text[j + 1] == ","
                    break
                else:
                    buf.append(text[j])
                    j += 1
            if closed:
                out.append("".join(buf))
                i = j + 1
            else:
                k = text.find(",", i)
                k = n if k < 0 else k
                out.append(text[i:k])
                i = k
        else:
            k = text.find(",", i)
            k = n if k < 0 else k
            out.append(text[i:k])
            i = k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append("")
            return out


def valid_mdy(s: str) -> bool:
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if not m:
        return False
    try:
        dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        return True
    except ValueError:
        return False


def expected_outcome(raw: bytes) -> tuple[str, str | None]:
    text = raw.decode("latin-1")
    if text.strip() == "":
        return "blank", None
    if text == HEADER:
        return "header", None
    fields = [None if f in MISSING_TOKENS else f for f in split_fields(text)]
    if len(fields) != len(FIELDS):
        return "rejected", "field_count"
    for (name, kind), v in zip(FIELDS, fields):
        if v is None:
            continue
        if kind == "int" and not (re.fullmatch(r"[+-]?\d+", v) and abs(int(v)) < 2**63):
            return "rejected", "bad_number"
        if kind == "dec" and not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", v):
            return "rejected", "bad_number"
    for (name, kind), v in zip(FIELDS, fields):
        if kind == "date" and v is not None and not valid_mdy(v):
            return "rejected", "bad_date"
    return "accepted", None


# Made-up export lines for the test: quoting, missing tokens, short and bad lines.
ODD_LINES = [
    b"",
    HEADER.encode(),
    b'1,OR-1,3/7/2021,3/9/2021,First Class,C-1,Ana,Consumer,X,Y,Z,12345,West,P-1,Furniture,Chairs,"Chair, ""Big"" caf\xe9",10.5,2,0.1,-3',
    b",OR-2,NA,null,First Class,C-1,Ana,Consumer,X,Y,Z,,West,P-1,Furniture,N/A,plain,NaN,,0,1e2",
    b"3,OR-3,2/30/2022,3/9/2021,First Class,C-1,Ana,Consumer,X,Y,Z,12345,West,P-1,Furniture,Chairs,p,1,2,0,1",
    b"4,OR-4,3/7/21,3/9/2021,First Class,C-1,Ana,Consumer,X,Y,Z,12345,West,P-1,Furniture,Chairs,p,1,2,0,1",
    b"5,OR-5,3/7/2021,3/9/2021,First Class,C-1,Ana,Consumer,X,Y,Z,12345,West,P-1,Furniture,Chairs,p,abc,2,0,1",
    b"6,OR-6,3/7/2021,3/9/2021,First Class,C-1,Ana,Consumer,X,Y,Z,12345,West,P-1,Furniture,Chairs,p,12,5,2,0,1",
    b"7,OR-7,3/7/2021",
    b'8,OR-8,3/7/2021,3/9/2021,First Class,C-1,Ana,Consumer,X,Y,Z,12345,West,P-1,Furniture,Chairs,"12,5",1,2,0,1',
    b'9,OR-9,3/7/2021,3/9/2021,First Class,C-1,Ana,Consumer,X,Y,Z,12345,West,P-1,Furniture,Chairs,p,"7",1.5,0,1',
]


def _check(spark, rows):
    df = spark.createDataFrame(rows, ORDER_CSV_LINES_SCHEMA)
    got = {(r.file_name, r.line_no): (r.outcome, r.reason) for r in parse_lines(df).select("file_name", "line_no", "outcome", "reason").collect()}
    want = {(f, n): expected_outcome(bytes(line)) for f, n, line in rows}
    assert got == want


def test_odd_lines(spark):
    _check(spark, [("odd.csv", i + 1, line) for i, line in enumerate(ODD_LINES)])


def test_typed_values_of_a_quoted_line(spark):
    df = spark.createDataFrame([("odd.csv", 1, ODD_LINES[2]), ("odd.csv", 2, ODD_LINES[3])], ORDER_CSV_LINES_SCHEMA)
    rows = {r.line_no: r for r in parse_lines(df).collect()}
    assert rows[1].product_name == 'Chair, "Big" café'
    assert rows[1].order_date == dt.date(2021, 3, 7) and rows[1].quantity == 2 and rows[1].profit == -3.0
    assert rows[2].row_id is None and rows[2].order_date is None and rows[2].sub_category is None
    assert rows[2].sales is None and rows[2].profit == 100.0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_line_matches_independent_reading(spark, scale):
    from tests.conftest import data_root

    path = os.path.join(data_root(), scale, "order_csv_lines.parquet")
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    _check(spark, rows)


def test_ingest_and_quarantine_partition_the_lines(spark, sf_small):
    from salescope.plans import ingest

    accepted = ingest.csv_ingest(spark, sf_small)
    quarantine = ingest.csv_quarantine(spark, sf_small)
    keys_a = {(r.file_name, r.line_no) for r in accepted.select("file_name", "line_no").collect()}
    keys_q = {(r.file_name, r.line_no) for r in quarantine.select("file_name", "line_no").collect()}
    assert not keys_a & keys_q
    total = pq.read_table(os.path.join(sf_small, "order_csv_lines.parquet")).to_pylist()
    body = [r for r in total if r["line"].decode("latin-1").strip() and r["line"].decode("latin-1") != HEADER]
    assert len(keys_a) + len(keys_q) == len(body)
    assert [f.name for f in accepted.schema.fields][:3] == ["file_name", "line_no", "row_id"]


def test_a_very_long_quoted_field_is_one_field(spark):
    from pyspark.sql import functions as F

    from salescope.sources.csv_ingest import FIELD_PATTERN

    long = "a ""b, " * 30_000
    line = f'1,"{long}",2'.replace('a b', 'a ""b')
    found = spark.createDataFrame([("," + line,)], "line string").select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), F.lit(1)).alias("f")).first().f
    assert [len(x) for x in found] == [1, len(line) - 4, 1]


def test_export_files_are_scanned_as_raw_lines(spark, tmp_path):
    from salescope.plans.ingest import export_files_to_feature_table
    from salescope.sources.csv_ingest import HEADER, read_export_lines

    def line(month, sales):
        return f'{month},O,{month}/3/2021,,"Caf\xe9, fast",C,N,S,X,Y,Z,,R,P,F,Chairs,"a ""b""",{sales},2,0,0'

    first = [HEADER, *[line(m, m) for m in range(1, 5)], "broken,line"]
    (tmp_path / "a.csv").write_bytes("\r\n".join(first).encode("latin-1"))
    (tmp_path / "b.csv").write_bytes("\n".join([line(m, m) for m in range(5, 8)] + [""]).encode("latin-1"))
    raw = {bytes(r.line).decode("latin-1") for r in read_export_lines(spark, str(tmp_path)).collect()}
    assert line(1, 1) in raw and "broken,line" in raw
    (row,) = export_files_to_feature_table(spark, str(tmp_path)).collect()
    assert (row.trend, row.sales, row.chairs, row.sales_lag_1, row.sales_lag_6) == (6, 7.0, 2, 6.0, 1.0)


def test_windows_line_ends_keep_every_byte(spark, tmp_path):
    from salescope.sources.csv_ingest import read_export_lines

    (tmp_path / "a.csv").write_bytes(b"1,Caf\xe9\r\n2,Caf\xe9\r\n\xe9\xe9\n\r\n")
    assert sorted(bytes(r.line) for r in read_export_lines(spark, str(tmp_path)).collect()) == [b"", b"1,Caf\xe9", b"2,Caf\xe9", b"\xe9\xe9"]


def test_a_carriage_return_after_a_quoted_field_is_kept(spark):
    from pyspark.sql import functions as F

    from salescope.sources.csv_ingest import FIELD_PATTERN

    found = spark.createDataFrame([(',1,"a"\r',)], "line string").select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), F.lit(1)).alias("f")).first().f
    assert found == ["1", '"a"\r']


def test_merged_exports_match_reference_sql(spark, sf_small):
    import duckdb

    from salescope.plans import ingest

    accepted = ingest.csv_ingest(spark, sf_small).toArrow()
    con = duckdb.connect()
    con.register("accepted", accepted)
    want = con.execute(ingest.MERGED_CSV_EXPORTS_SQL).fetchall()
    merged = ingest.merged_csv_exports(spark, sf_small)
    got = [tuple(r) for r in merged.collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert sum(r[-1] for r in got) == accepted.num_rows > len(got)


def test_exports_may_be_merged_in_any_order(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from salescope.plans import ingest
    from salescope.streaming.merged_lines import merge_lines

    accepted = ingest.csv_ingest(spark, sf_small)
    parts = [accepted.where(F.crc32("file_name") % 3 == k) for k in range(3)]
    for name, order in (("up", (0, 1, 2)), ("down", (2, 1, 0))):
        for k in order:
            merged = merge_lines(spark, parts[k], str(tmp_path / name))
        assert sorted(map(str, merged.collect())) == sorted(map(str, ingest.merged_csv_exports(spark, sf_small).collect()))
