"""The results store: missing tables, read-back order and types, commits."""

import os

import pytest
from pyspark.sql import functions as F

from termjury.schema import RESULT_COLUMNS, RESULT_SCHEMA
from termjury.sources import results as store
from tests.compare import diff_rows
from tests.conftest import data_dir


def stored(spark):
    return store.load_results(spark, f"{data_dir('odd')}/review_results.parquet")


def rows(df):
    return [tuple(r) for r in df.collect()]


def files_in(folder):
    found = [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.startswith("part-")]
    return {os.path.basename(path): os.stat(path).st_mtime_ns for path in found}


def test_missing_table_is_empty_with_schema(spark, scratch):
    df = store.load_results(spark, os.path.join(scratch, "nothing-here"))
    assert df.schema == RESULT_SCHEMA and df.count() == 0


def test_commit_appends_whole_sets_and_reads_back(spark, scratch):
    target = os.path.join(scratch, "results")
    # Spread the stored rows over three sets so that commits add whole sets.
    all_rows = stored(spark).withColumn("concept_set_id", (F.col("concept_id") % 3 + 7).cast("bigint"))
    ids = sorted(r.concept_set_id for r in all_rows.select("concept_set_id").distinct().collect())
    store.commit_results(all_rows.where(F.col("concept_set_id") != ids[-1]), target)
    before = {p for p in os.listdir(target) if p.startswith("concept_set_id=")}
    files = {p: sorted(os.listdir(os.path.join(target, p))) for p in before}
    out = store.commit_results(all_rows.where(F.col("concept_set_id") == ids[-1]), target)
    assert {p: sorted(os.listdir(os.path.join(target, p))) for p in before} == files
    assert out.columns == list(RESULT_COLUMNS)
    assert diff_rows(rows(out), rows(all_rows)) == []
    after = {p for p in os.listdir(target) if p.startswith("concept_set_id=")}
    assert len(before) == 2 and after - before == {f"concept_set_id={ids[-1]}"}


def test_commit_with_new_columns_reads_as_union(spark, scratch):
    target = os.path.join(scratch, "results")
    all_rows = stored(spark)
    even = F.col("concept_id") % 2 == 0
    store.commit_results(all_rows.where(even), target)
    before = files_in(target)
    extra = all_rows.where(~even).drop("parse_error").withColumn("note", F.lit("n"))
    out = store.commit_results(extra, target)
    assert before.items() <= files_in(target).items()  # stored files stay as they are
    assert out.columns == [c for c in RESULT_COLUMNS] + ["note"]
    assert out.schema["concept_set_id"].dataType.typeName() == "long"
    assert out.count() == all_rows.count()
    assert out.where(F.col("note").isNull()).count() == all_rows.where(even).count()
    assert out.where(F.col("parse_error").isNull()).count() == all_rows.where(~even).count()


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    target = os.path.join(scratch, "results")
    all_rows = stored(spark)
    store.commit_results(all_rows, target)
    one = all_rows.select("concept_id", "llm_model").limit(3)
    out = store.overwrite_results(one, target)
    assert out.columns == ["concept_id", "llm_model"] and out.count() == 3


def test_union_by_name(spark):
    all_rows = stored(spark)
    new = all_rows.select(*reversed([c for c in RESULT_COLUMNS if c != "condition"]))
    out = store.union_results(all_rows, new)
    assert out.columns == list(RESULT_COLUMNS)
    assert out.where(F.col("condition").isNull()).count() >= all_rows.count()


def test_catalog_table_round_trip(spark):
    name = "termjury_results_roundtrip"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert store.load_results(spark, name).count() == 0
    all_rows = stored(spark).withColumn("concept_set_id", (F.col("concept_id") % 2 + 1).cast("bigint"))
    store.commit_results(all_rows.where(F.col("concept_set_id") == 1), name)
    out = store.commit_results(all_rows.where(F.col("concept_set_id") == 2), name)
    assert diff_rows(rows(out.select(*RESULT_COLUMNS)), rows(all_rows)) == []
    loaded = store.load_results(spark, name)
    assert loaded.columns == list(RESULT_COLUMNS) and loaded.count() == all_rows.count()
    one = store.overwrite_results(all_rows.where(F.col("concept_set_id") == 1), name)
    assert one.count() == all_rows.where(F.col("concept_set_id") == 1).count()
    spark.sql(f"DROP TABLE {name}")


def test_commit_keeps_rows_without_a_set_and_any_column_order(spark, scratch):
    target = os.path.join(scratch, "results")
    all_rows = stored(spark)
    store.commit_results(all_rows, target)
    before = files_in(target)
    nameless = all_rows.limit(6).withColumn("concept_set_id", F.lit(None).cast("bigint"))
    out = store.commit_results(nameless.select(*reversed(nameless.columns)), target)
    assert before.items() <= files_in(target).items()
    assert diff_rows(rows(out), rows(all_rows.union(nameless))) == []


def test_stop_during_a_commit_loses_no_stored_row(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "results")
    all_rows = stored(spark)
    store.commit_results(all_rows, target)

    def stop(*_):
        raise InterruptedError("stopped")

    monkeypatch.setattr(store, "_publish_sets", stop)
    with pytest.raises(InterruptedError):
        store.commit_results(all_rows.withColumn("concept_set_id", F.lit(5).cast("bigint")).withColumn("note", F.lit(1)), target)
    assert diff_rows(rows(store.load_results(spark, target)), rows(all_rows)) == []


def test_catalog_table_gains_columns_and_keeps_its_rows(spark):
    all_rows = stored(spark)
    for by_set in (True, False):
        name = f"termjury_results_older_{by_set}".lower()
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        older = all_rows.drop("looked_up_ancestor").write
        (older.partitionBy("concept_set_id") if by_set else older).saveAsTable(name)
        out = store.commit_results(all_rows.withColumn("concept_set_id", F.lit(5).cast("bigint")), name)
        assert out.where("concept_set_id = 5 and looked_up_ancestor is not null").count() == all_rows.count()
        assert out.where("concept_set_id != 5 and looked_up_ancestor is null").count() == all_rows.count()
        spark.sql(f"DROP TABLE {name}")


def test_clashing_types_are_refused(spark, scratch):
    target = os.path.join(scratch, "results")
    store.commit_results(stored(spark), target)
    with pytest.raises(ValueError, match="relevance_score"):
        store.commit_results(stored(spark).withColumn("relevance_score", F.lit(1)), target)


def test_overwrite_is_exact_in_both_overwrite_modes(spark, scratch):
    all_rows = stored(spark).withColumn("concept_set_id", (F.col("concept_id") % 2).cast("bigint"))
    one = all_rows.where("concept_set_id = 1")
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        for target in (os.path.join(scratch, mode), f"termjury_overwritten_{mode}"):
            store.commit_results(all_rows, target)
            out = store.overwrite_results(one, target)
            assert out.columns == list(RESULT_COLUMNS) and diff_rows(rows(out), rows(one)) == []
            assert diff_rows(rows(store.load_results(spark, target)), rows(one)) == []
            assert store.commit_results(all_rows, target).count() == one.count() + all_rows.count()
            assert store.overwrite_results(one.limit(0), target).count() == 0
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("step", [1, 2])
def test_stop_while_replacing_leaves_one_whole_table(spark, scratch, monkeypatch, step):
    """A stop before the first rename leaves the old table, one between the two the new table."""
    all_rows = stored(spark)
    new = all_rows.limit(4).select("concept_set_id", "concept_id", "llm_model", "relevance_score")
    for target in (os.path.join(scratch, "r"), f"termjury_replaced_{step}"):
        store.commit_results(all_rows, target)
        rename, calls = store._rename_table, []

        def stops(*names):
            calls.append(names)
            if len(calls) == step:
                raise InterruptedError("stopped")
            rename(*names)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(store, "_rename_table", stops)
            store.overwrite_results(new, target)
        left = store.load_results(spark, target)
        assert left.count() == (all_rows.count() if step == 1 else 4)
        assert store.overwrite_results(new, target).count() == 4


def test_rows_for_stored_sets_are_added_whole_after_a_stop(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "results")
    all_rows = stored(spark).withColumn("concept_set_id", (F.col("concept_id") % 3).cast("bigint"))
    store.commit_results(all_rows, target)
    monkeypatch.setattr(store, "ROWS_PER_WRITE_TASK", 20)  # several files for each set
    rename, moved = store.rename, []

    def stops(*names):
        moved.append(names)
        if len(moved) == 3:
            raise InterruptedError("stopped")
        rename(*names)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "rename", stops)
        store.commit_results(all_rows, target)
    partly = store.load_results(spark, target).count()
    assert all_rows.count() < partly < 2 * all_rows.count()
    store.finish_commits(spark, target)
    assert diff_rows(rows(store.load_results(spark, target)), rows(all_rows.union(all_rows))) == []


def test_commit_to_an_undivided_table_is_all_or_nothing(spark, monkeypatch):
    name, all_rows = "termjury_undivided", stored(spark)
    all_rows.drop("looked_up_ancestor").write.saveAsTable(name)

    def stop(*_):
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "rename", stop)
        store.commit_results(all_rows, name)
    spark.catalog.refreshTable(name)
    assert diff_rows(rows(spark.table(name).drop("looked_up_ancestor")), rows(all_rows.drop("looked_up_ancestor"))) == []
    store.commit_results(all_rows, name)
    assert spark.table(name).count() == 2 * all_rows.count()
    assert spark.table(name).where("looked_up_ancestor is null").count() == all_rows.count()


def test_text_ids_come_back_as_they_were(spark, scratch):
    ids = ["007", "7", " a", "a", "A", "", "x/y=z", "__HIVE_DEFAULT_PARTITION__", "é" * 300]
    table = spark.createDataFrame([(i, f"c{i}", "m") for i in ids], "concept_set_id string, concept_id string, llm_model string")
    target = os.path.join(scratch, "results")
    store.commit_results(table.where("concept_set_id != 'A'"), target)
    store.commit_results(table.where("concept_set_id = 'A'"), target)
    assert sorted(r.concept_set_id for r in store.load_results(spark, target).collect()) == sorted(ids)


def test_publishing_a_set_takes_few_file_system_lookups(spark, scratch, monkeypatch):
    lookups, look_up = [], store._fs_path
    monkeypatch.setattr(store, "_fs_path", lambda *args: lookups.append(1) or look_up(*args))
    sets = spark.range(60).select(F.col("id").alias("concept_set_id"), F.lit("4").alias("relevance_score"))
    target = os.path.join(scratch, "results")
    assert store.append_results(sets.coalesce(1), target, spread=True) == 60
    assert len(lookups) < 60
    assert spark.read.parquet(target).count() == 60
