from __future__ import annotations

from unittest.mock import Mock

import pytest

from mealmart.session import (
    apply_defaults,
    is_small,
    materialize,
    run_concurrently,
    short_lived_intermediates,
    new_work_dir,
)
from mealmart.sources.files import exists


def _mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_cluster_work_dir_is_under_shared_checkpoint_dir():
    work_dir = new_work_dir(_mock_cluster_session("hdfs:///shared/"), "x")
    assert work_dir.startswith("hdfs:///shared/mealmart/")


def test_cluster_work_dir_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(_mock_cluster_session(None), "x")


def test_materialized_rows_are_computed_once_and_have_known_size(spark):
    materialized = materialize(spark.range(10).selectExpr("id", "uuid() AS drawn"))
    assert materialized.collect() == materialized.select("*").collect()
    assert is_small(materialized)
    assert not is_small(spark.range(10**9))


def test_short_lived_intermediates_deletes_only_files_created_in_scope(spark):
    before_scope = materialize(spark.range(1))
    with short_lived_intermediates():
        (in_scope,) = run_concurrently(materialize, [spark.range(1)])
    after_scope = materialize(spark.range(1))
    files_exist = [
        exists(spark, df.inputFiles()[0])
        for df in (before_scope, in_scope, after_scope)
    ]
    assert files_exist == [True, False, True]


def test_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    apply_defaults(session)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
