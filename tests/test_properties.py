"""Properties of validation over generated rows (repeated keys, NULLs, blanks, bad dates)."""

from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from loadgate.contract import DATE, NUMBER, TEXT, Check, ColumnSpec, ForeignKey, TableContract
from loadgate.operators.audit import rejection_funnel
from loadgate.plans.validate import validate

CONTRACT = TableContract(
    table="T",
    columns=(
        ColumnSpec("id", NUMBER, 1, precision=3, scale=0),
        ColumnSpec("code", TEXT, 2, length=2, default_sql="'Z'"),
        ColumnSpec("amount", NUMBER, 3, precision=5, scale=2),
        ColumnSpec("day", DATE, 4),
        ColumnSpec("parent", NUMBER, 5, precision=3, scale=0),
    ),
    primary_key=("id",),
    checks=(Check("ck_code", "code IN ('A','B','Z')"), Check("ck_amount", "amount >= 0")),
    foreign_keys=(ForeignKey("P", ("parent",), ("pid",)),),
)

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-5, 12), st.just(5000)),
        st.one_of(st.none(), st.sampled_from(["", " ", "A", "B", "Z", "a", "ABC"])),
        st.one_of(st.none(), st.sampled_from(["1.5", "-2", "999.999", "1000", "x", " 7 ", ""])),
        st.one_of(st.none(), st.sampled_from(["01/02/2020", "1/2/2020 10:00:00", "31/02/2020", "2020-02-01", "n/a"])),
        st.one_of(st.none(), st.integers(0, 4)),
    ),
    max_size=40,
)
SCHEMA = "id bigint, code string, amount string, day string, parent bigint"


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_validation_properties(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    parents = spark.createDataFrame([(0,), (1,), (2,), (2,)], "pid bigint")
    tagged = validate(df, CONTRACT, lambda fk: parents.distinct())
    outcomes = [r["outcome"] for r in tagged.collect()]
    assert len(outcomes) == len(data)

    accepted = tagged.filter("outcome = 'accepted'").drop("outcome")
    again = validate(accepted, CONTRACT, lambda fk: parents)
    assert again.filter("outcome <> 'accepted'").count() == 0

    split = validate(df.repartition(3), CONTRACT, lambda fk: parents)
    assert sorted(map(tuple, rejection_funnel(split).collect())) == sorted(map(tuple, rejection_funnel(tagged).collect()))

    for r in tagged.collect():
        if r["outcome"] == "accepted":
            assert r["id"] is not None and r["code"] in ("A", "B", "Z")
            assert r["amount"] is not None and r["amount"] >= Decimal(0) and r["parent"] in (0, 1, 2)
