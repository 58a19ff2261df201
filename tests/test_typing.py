"""Typing rules of both core layouts on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.numeric import to_decimal, to_long
from strata.operators import insurance as I
from strata.operators import ratings as R
from strata.plans import insurance

FIELDS = ", ".join(f"{c} string" for c in R.RATING_FIELDS)


def typed_ratings(spark, rows):
    df = spark.createDataFrame(rows, f"file_name string, row_no bigint, received_at timestamp, {FIELDS}")
    return {r.row_no: r for r in R.export_records_typed(df).collect()}


def rec(row_no, **values):
    """A made-up export record: blank fields except those given."""
    import datetime as dt

    base = {c: "" for c in R.RATING_FIELDS}
    base.update(values)
    return ("f.csv", row_no, dt.datetime(2024, 1, 2, 23, 30)) + tuple(base[c] for c in R.RATING_FIELDS)


def test_ratings_rules_round_and_default(spark):
    out = typed_ratings(
        spark,
        [
            rec(1, id="1", name='Beta, "Gold"', year="1997", positivity_ratio="0.333333333333335", to_beat_main="1.005"),
            rec(2, id="4", name="Дельта", year="2023.0", reviewer_rating="6.5", positivity_ratio="999.99999999999999",
                to_beat_main="9999.99", to_beat_completionist="99999.99", extra_content_length="-1.5"),
            rec(3, id="-2.5", year="-0.4"),
        ],
    )
    one, two, three = out[1], out[2], out[3]
    assert one.bad_column is None and one.name == 'Beta, "Gold"'
    assert one.positivity_ratio == Decimal("0.33333333333334") and one.to_beat_main == Decimal("1.01")
    assert one.to_beat_extra == Decimal("0.00") and one.metacritic_rating == 0 and one.tags == ""
    assert two.year == 2023 and two.reviewer_rating == 7 and two.positivity_ratio == Decimal("999.99999999999999")
    assert two.extra_content_length == Decimal("-1.50") and two.name == "Дельта"
    assert three.id == -3 and three.year == 0
    assert one.source_table == "stage.ratings_all" and str(one.insert_date) == "2024-01-02"


@pytest.mark.parametrize(
    "values, bad",
    [
        ({"id": ""}, "id"),
        ({"id": "abc"}, "id"),
        ({"id": "1", "positivity_ratio": "1000"}, "positivity_ratio"),
        ({"id": "1", "to_beat_main": "9999.995"}, "to_beat_main"),
        ({"id": "1", "year": " "}, "year"),
        ({"id": "1", "year": "12,5"}, "year"),
        ({"id": "1", "metacritic_rating": "N/A"}, "metacritic_rating"),
        ({"id": "1", "year": "99999999999999999999"}, "year"),
        ({"id": "1", "name": "x" * 257}, "name"),
        ({"id": "1", "tags": "t" * 2049}, "tags"),
        ({"id": "x", "name": "x" * 257}, "id"),
    ],
)
def test_ratings_rules_reject(spark, values, bad):
    assert typed_ratings(spark, [rec(1, **values)])[1].bad_column == bad


def test_ratings_absent_fields(spark):
    import datetime as dt

    row = ("f.csv", 1, dt.datetime(2024, 1, 2)) + (None,) * len(R.RATING_FIELDS)
    out = typed_ratings(spark, [row])[1]
    assert out.bad_column is None and out.id is None and out.name is None and out.year == 0
    assert out.tags is None and out.to_beat_main == Decimal("0.00")
    # A name of exactly 256 characters, counted in code points, is kept.
    assert typed_ratings(spark, [rec(1, id="1", name="日" * 256)])[1].bad_column is None


def typed_lines(spark, values):
    import datetime as dt

    rows = [("p.csv", 1, i + 2, dt.datetime(2024, 5, 1, 10), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_path string, generation bigint, line_no bigint, landed_at timestamp, value string")
    return [r for r in I.type_staged(df).orderBy("line_no").collect()]


def test_insurance_rules(spark):
    # Made-up policy lines, including deliberately malformed ones.
    out = typed_lines(
        spark,
        [
            "19,female,27.9,0,yes,southwest,1000.1234567",
            "40,female,30.00004,0,Yes,northeast,0.5",
            "64,male,41.2,3,no,northwest,",
            "18.5,M,30,,y,Southeast ,12.123456789",
            "n/a,male,30,1,no,southwest,1",
            "30,nonbinary,30,1,no,southwest,1",
            "30,male,30,1,no,southeast-coastal-zone,1",
            "30,male,30,1,no,southwest",
            "30,male,30,1,no,southwest,1,extra",
            "30,male,30,1,no,southwest,99999999999.1",
            ",,,,,,",
        ],
    )
    bad = [r.bad_field for r in out]
    assert bad == [None, None, None, None, "age", "sex", "region", "fields", "fields", "charges", None]
    assert out[1].bmi == Decimal("30.0000") and out[1].smoker == "Yes"
    assert out[2].charges is None
    assert out[3].age == 19 and out[3].children is None and out[3].region == "Southeast "
    assert out[3].charges == Decimal("12.1234568")
    assert all(v is None for v in (out[10].age, out[10].sex, out[10].charges))
    assert out[0].source_table == "stage.insurance" and str(out[0].insert_date) == "2024-05-01"


def test_stage_value_cut_at_first_tab(spark):
    import datetime as dt

    rows = [
        ("p.csv", 1, dt.datetime(2024, 1, 1), 1, "age,sex,bmi,children,smoker,region,charges"),
        ("p.csv", 1, dt.datetime(2024, 1, 1), 2, "1,m,2,3,no,x,4\tverified\tagain"),
        ("p.csv", 1, dt.datetime(2024, 1, 1), 3, ""),
        ("p.csv", 1, dt.datetime(2024, 1, 1), 4, "1,m,2,3,no,x,4"),
        ("p.csv", 1, dt.datetime(2024, 1, 1), 5, "1,m,2,3,no,x,4"),
        ("p.csv", 2, dt.datetime(2024, 2, 1), 2, "9,f,9,9,yes,y,9"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, generation bigint, landed_at timestamp, line_no bigint, line string")
    staged = sorted((r.line_no, r.value, r.generation) for r in I.ingest_lines(lines).collect())
    assert staged == [(2, "1,m,2,3,no,x,4", 1), (4, "1,m,2,3,no,x,4", 1), (5, "1,m,2,3,no,x,4", 1)]


def test_text_with_a_line_break_is_not_numeric(spark):
    texts = ["12", "12\n", "12\r", "12\r\n", "12.5\n", "\n12"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_long(F.col("t")), to_decimal(F.col("t"), 9, 2))
    assert [tuple(v is not None for v in row) for row in rows.collect()] == [(True, True)] + [(False, False)] * 5


def typed_in_a_filter(df):
    """Whether the plan of ``df`` parses numbers within a filter, and so once more than the typing itself."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any("Filter" in line and "RLIKE" in line for line in plan.splitlines())
