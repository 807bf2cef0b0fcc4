"""Results do not depend on row order or partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st

from lapsekit.operators import features as fx
from lapsekit.operators.cleaning import clean_transactions

SCHEMA = "customer_id string, transaction_date timestamp_ntz, amount double, product_name string"

# Made-up purchases: a few customers, dates over two years, repeated rows allowed.
rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", " a"]),
        st.integers(min_value=0, max_value=730 * 24),
        st.sampled_from([0.0, 1.5, 10.0, 99.99, 250.0]),
        st.sampled_from([None, "Lamp", "lamp", "Mug"]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(rows)
def test_feature_matrix_ignores_partitioning(spark, data):
    start = datetime(2023, 7, 1)
    built = [(c, start + timedelta(hours=h), a, p) for c, h, a, p in data]
    df = spark.createDataFrame(built, SCHEMA)
    one = fx.feature_matrix(clean_transactions(df.coalesce(1))).toPandas().sort_values("customer_id").reset_index(drop=True)
    many = fx.feature_matrix(clean_transactions(df.repartition(5))).toPandas().sort_values("customer_id").reset_index(drop=True)
    assert one.round(9).equals(many.round(9))
