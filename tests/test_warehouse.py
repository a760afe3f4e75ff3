from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mealmart.operators.frames import MissingInputError
from mealmart.sources.files import ConcurrentWriteError
from mealmart.sources.tables import open_tables, warehouse_over_extract
from mealmart.sources.warehouse import Warehouse
from tests.support import (
    collect_by_key,
    make_df,
    stop_before_commit,
    values,
    write_extract,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose table ``t`` holds ids 0 to 99 in four files.

    The warehouse path contains characters that must be escaped in a URI.
    """
    store = Warehouse(spark, str(tmp_path / "dépôt one"))
    with store.transaction() as tx:
        tx.replace(
            "t", spark.range(100, numPartitions=4).withColumn("n", col("id")), ["id"]
        )
    return store


def get_file_names_by_id(store: Warehouse) -> dict:
    return collect_by_key(
        store.snapshot()["t"].select("id", "_metadata.file_name"), "id", "file_name"
    )


def test_interrupted_transaction_leaves_tables_unchanged(spark, warehouse):
    with stop_before_commit(), warehouse.transaction() as tx:
        tx.delete("t", spark.range(50))
        tx.replace("other", spark.range(3), ["id"])
        assert tx["t"].count() == 50
        assert warehouse.snapshot()["t"].count() == 100
    assert list(warehouse.snapshot()) == ["t"]
    assert warehouse.snapshot()["t"].count() == 100


def test_earlier_versions_stay_readable(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.delete("t", spark.range(100))
    assert (warehouse.snapshot(1)["t"].count(), warehouse.snapshot()["t"].count()) == (
        100,
        0,
    )


def test_stale_transaction_raises_concurrent_write_error(warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_tx:
        slow_tx.claim("slow")
        with warehouse.transaction() as fast_tx:
            fast_tx.claim("fast")
    assert warehouse.snapshot().marks == {"fast": 0}


def test_batches_are_claimed_once_and_replays_commit_nothing(warehouse):
    claims = []
    for batch_id in [*range(9), 8, 3]:
        with warehouse.transaction() as tx:
            claims.append(tx.claim("feed", batch_id))
    assert claims == [True] * 9 + [False] * 2
    assert warehouse.snapshot().version == 10


def test_only_folders_with_changed_keys_are_rewritten(
    spark, warehouse, large_tables, tmp_path
):
    files_before = get_file_names_by_id(warehouse)
    for _ in range(2):
        with warehouse.transaction() as tx:
            tx.update(
                "t", make_df(spark, "id long", [3, 99, 500]), {"n": col("n") + 1000}
            )
    files_after = get_file_names_by_id(warehouse)
    assert {
        key for key in files_before if files_before[key] == files_after[key]
    } == set(range(25, 75))

    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "dépôt one", tmp_path / "copy"))
    )
    expected = {key: key for key in range(100)} | {3: 2003, 99: 2099}
    assert collect_by_key(warehouse_copy.snapshot()["t"], "id", "n") == expected


def test_accumulate_increments_existing_rows_and_inserts_new_keys(
    spark, warehouse, either_size
):
    with warehouse.transaction() as tx:
        tx.accumulate("t", make_df(spark, "id long, n long", [(5, 10), (200, 1)]))
    expected = {key: key for key in range(100)} | {5: 15, 200: 1}
    assert collect_by_key(warehouse.snapshot()["t"], "id", "n") == expected


def test_rewrite_compacts_small_appends(spark, warehouse, large_tables):
    for start in range(100, 114, 2):
        with warehouse.transaction() as tx:
            tx.append(
                "t",
                spark.range(start, start + 2, numPartitions=2).withColumn("n", lit(0)),
            )
            if start == 100:
                tx.delete("t", make_df(spark, "id long", [100]))
    with warehouse.transaction() as tx:
        tx.rewrite("t")
    assert sorted(values(warehouse.snapshot()["t"], "id")) == [
        *range(100),
        *range(101, 114),
    ]
    assert len(warehouse.snapshot().folders()) <= 4


@pytest.mark.parametrize(
    "attached",
    [
        {"jan/t.parquet": "x.parquet", "feb/t.parquet": "y.parquet"},
        {"jan": "part-0.parquet", "jan 100%": "part-0.parquet"},
        {"jan/x.parquet": "", "jan/y.parquet": ""},
    ],
)
def test_similarly_named_paths_do_not_collide(spark, tmp_path, either_size, attached):
    for key, (location, file_name) in enumerate(attached.items(), start=1):
        (tmp_path / location / file_name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"id": [key], "n": [10]}), tmp_path / location / file_name
        )
    store = Warehouse(spark, str(tmp_path / "store"))
    first_key = make_df(spark, "id long", [1])
    with store.transaction() as tx:
        for name in ("updated", "deleted", "added_to"):
            tx.create(name, StructType.fromDDL("id long, n long"), ["id"])
            for location in attached:
                tx.attach(name, str(tmp_path / location))
        tx.update("updated", first_key, {"n": lit(11)})
        tx.delete("deleted", first_key)
        tx.accumulate("added_to", first_key.withColumn("n", lit(5)))
    assert {name: sorted(values(store.snapshot()[name])) for name in tx} == {
        "updated": [(1, 11), (2, 10)],
        "deleted": [(2, 10)],
        "added_to": [(1, 15), (2, 10)],
    }


def test_attached_extract_is_not_modified(spark, tmp_path, either_size):
    extract = write_extract(tmp_path / "extract", food_orders=[{}, {}])
    store = warehouse_over_extract(
        spark, extract, str(tmp_path / "store"), ["food_orders"]
    )
    with store.transaction() as tx:
        tx.delete("food_orders", make_df(spark, "order_id long", [1]))
    assert values(open_tables(spark, store.root)["food_orders"], "order_id") == [2]
    assert values(open_tables(spark, extract)["food_orders"], "order_id") == [1, 2]


def test_snapshot_error_names_missing_table(warehouse):
    with pytest.raises(MissingInputError, match="no table payments"):
        warehouse.snapshot()["payments"]
