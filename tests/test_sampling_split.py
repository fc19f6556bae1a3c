from pyspark.sql import functions as F

from churnlens.ml.split import stratified_split
from churnlens.operators.sampling import global_row_number, seeded_sample


def test_seeded_sample_exact_and_repeatable(spark):
    df = spark.range(20000).select(F.format_string("C%06d", "id").alias("customer_id")).repartition(7)
    a = seeded_sample(df, 1234, 42)
    b = seeded_sample(df, 1234, 42)
    ids_a = sorted(r[0] for r in a.collect())
    assert len(ids_a) == 1234 == len(set(ids_a))
    assert ids_a == sorted(r[0] for r in b.collect())
    assert ids_a != sorted(r[0] for r in seeded_sample(df, 1234, 7).collect())
    assert seeded_sample(df.limit(50), 1234).count() == 50


def test_global_row_number_matches_sort(spark):
    df = spark.range(5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k")).repartition(6)
    rows = global_row_number(df, "k", "n").collect()
    assert sorted((r["n"], r["k"]) for r in rows) == list(enumerate(sorted(r["k"] for r in rows)))


def test_global_row_number_of_a_large_wide_table(spark):
    n = 150_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), F.col("id").alias("a"), F.hex("id").alias("b")).repartition(9, "a")
    rows = global_row_number(df, "k", "n")
    for _ in range(2):
        assert rows.filter("n = k and a * 7919 % 150000 = k and b = hex(a)").count() == n
    thinned = [r for r in rows.collect() if r["n"] % 30 == 0]
    assert sorted(r["k"] for r in thinned) == list(range(0, n, 30))


def test_stratified_split_quotas(spark):
    # Made-up labels with uneven class sizes.
    data = [(f"C{i:05d}", "Stayed" if i % 10 < 7 else ("Company_Churn" if i % 10 < 9 else "Bundle_Switch"))
            for i in range(10007)] + [("X1", None), ("X2", "Other")]
    df = spark.createDataFrame(data, "customer_id string, churn_type string").repartition(4)
    split = stratified_split(df)
    rows = split.collect()
    assert len(rows) == 10007
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == -(-2 * 10007 // 10)
    for k in ("Stayed", "Company_Churn", "Bundle_Switch"):
        n_k = sum(1 for r in rows if r["churn_type"] == k)
        t_k = sum(1 for r in test if r["churn_type"] == k)
        assert abs(t_k - 0.2 * n_k) < 1
    again = {r["customer_id"]: r["split"] for r in stratified_split(df).collect()}
    assert again == {r["customer_id"]: r["split"] for r in rows}
