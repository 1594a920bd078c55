"""Tables laid out for several filters, and the relational load that uses them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.plans import serving, storage
from corpreg.session import most_frequent
from corpreg.sinks import clustered
from corpreg.sinks.relational import FolderTarget
from corpreg.specs import ESTABELECIMENTOS, REGISTRY
from oracle import assert_matches_sql

FILTERS = ["uf", "situacao_cadastral", "cnae_fiscal_principal", "municipio", "cnpj_basico"]


def bag(df):
    return Counter(tuple(row) for row in df.collect())


@pytest.fixture(scope="module")
def establishments(spark, sf001):
    return read_table(spark, sf001, "estabelecimentos")


def test_every_filter_opens_fewer_files(spark, establishments, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("layout") / "table")
    clustered.write_clustered(establishments, path, ["cnpj_basico"], curve_by=FILTERS, files=64)
    files = len(spark.read.parquet(path).inputFiles())
    assert files >= 32
    for column in FILTERS:
        value = most_frequent(establishments, column)
        opened = clustered.files_with(spark, path, **{column: value})
        assert 0 < len(opened) < files, column
        found = clustered.read_clustered(spark, path, establishments.columns, **{column: value})
        assert len(found.inputFiles()) == len(opened)
        assert bag(found) == bag(establishments.where(F.col(column) == value))
    none = clustered.read_clustered(spark, path, establishments.columns, municipio="no such code")
    assert none.count() == 0 and none.columns == establishments.columns


def test_values_of_the_partition_column_stay_as_they_are(spark, tmp_dir):
    # Made-up states: empty, null, blank, and ones that folder names or type guesses could change.
    states = ["SP", "", None, " sp ", "02", "a/b=c%20", "*", "São", "__HIVE_DEFAULT_PARTITION__"]
    rows = [(str(i), state) for i, state in enumerate(states * 2)]
    df = spark.createDataFrame(rows, "cnpj_basico string, uf string")
    for curve in ([], ["cnpj_basico"]):
        path = f"{tmp_dir}/{len(curve)}"
        clustered.write_clustered(df, path, ["cnpj_basico"], curve, partition_by=["uf"])
        back = clustered.read_clustered(spark, path, df.columns, ["uf"])
        assert bag(back) == bag(df)
        for state in filter(None, states):
            assert back.where(F.col("uf") == state).count() == 2
            one = clustered.read_clustered(spark, path, df.columns, ["uf"], uf=state)
            assert one.count() == 2
    assert clustered.read_clustered(spark, path, df.columns, ["uf"], cnpj_basico="4").count() == 1


def test_clean_tables_load_together(spark, sf0001, tmp_dir):
    first = FolderTarget(f"{tmp_dir}/first", serving.SERVING_LAYOUTS)
    report = serving.load_valid_rows(spark, sf0001, first, f"{tmp_dir}/rejects")
    rows = {r.table: r for r in report.collect()}
    assert set(rows) == {spec.served_as for spec in REGISTRY}
    assert all(r.n_rows == r.n_copies + r.n_rejected + r.n_loaded for r in rows.values())
    rejected = spark.read.parquet(f"{tmp_dir}/rejects")
    assert {r.table: r["count"] for r in rejected.groupBy("table").count().collect()} == {
        name: r.n_rejected for name, r in rows.items() if r.n_rejected}
    assert rejected.where("size(reasons) = 0 OR row IS NULL").count() == 0

    # What was loaded is clean, so the strict load accepts it and stores the same ten tables.
    for spec in REGISTRY:
        loaded = first.read(spark, spec.served_as)
        (loaded.select(*[F.col(s).alias(c) for s, c in zip(spec.serving_columns, spec.columns)])
         .write.parquet(f"{tmp_dir}/clean/{spec.name}.parquet"))
    second = FolderTarget(f"{tmp_dir}/second", serving.SERVING_LAYOUTS)
    strict = serving.load_relational(spark, f"{tmp_dir}/clean", second).collect()
    assert all(r.loaded for r in strict) and len(strict) == len(REGISTRY)
    for spec in REGISTRY:
        assert bag(second.read(spark, spec.served_as)) == bag(first.read(spark, spec.served_as))
    active = second.read(spark, "estabelecimentos", situacao_cadastral="02", uf="SP")
    whole = first.read(spark, "estabelecimentos")
    assert bag(active) == bag(whole.where("situacao_cadastral = '02' AND uf = 'SP'"))


def test_valid_rows_equal_sql(spark, sf001):
    assert_matches_sql(serving.load_valid_rows(spark, sf001), serving.LOAD_VALID_ROWS_SQL, sf001)


def test_rejected_rows_name_every_reason(spark):
    # Made-up rows: an exact copy, a shared key, a null key part and a value over its width.
    def row(root, order, name="x", size="1"):
        return (root, order, "00", size, name, *[None] * 25)

    rows = [row("1", "1"), row("1", "1"), row("2", "1"), row("2", "1", "y"), row(None, "1"),
            row("3", "1", size="22"), row("4", "1", size="1   "), row(None, "2", size="22")]
    judged = serving.judged_rows(spark.createDataFrame(rows, ESTABELECIMENTOS.schema),
                                 ESTABELECIMENTOS)
    found = Counter((r.cnpj_basico, r.copies, tuple(r.reasons)) for r in judged.collect())
    assert found == Counter([("1", 1, ()), ("2", 0, ("repeated_key",)), ("2", 0, ("repeated_key",)),
                             (None, 0, ("null_key",)), ("3", 0, ("width",)), ("4", 0, ()),
                             (None, 0, ("null_key", "width"))])


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    rows = spark.createDataFrame([(str(i), "1", "00", *[None] * 27) for i in range(9)],
                                 ESTABELECIMENTOS.schema)
    plan = serving.judged_rows(rows, ESTABELECIMENTOS)._jdf.queryExecution().executedPlan()
    others = [line for line in plan.toString().splitlines() if "LeftAnti" in line]
    assert len(others) == 1 and "BroadcastHashJoin" in others[0]


def test_clustered_establishments_filter_by_folder_and_file(spark, sf001, establishments, tmp_dir):
    storage.write_clustered(spark, sf001, f"{tmp_dir}/by-state")
    found = storage.read_clustered(spark, f"{tmp_dir}/by-state", uf="SP", situacao_cadastral="08")
    want = establishments.where("uf = 'SP' AND situacao_cadastral = '08'")
    assert bag(found) == bag(want) and found.columns == list(ESTABELECIMENTOS.columns)
