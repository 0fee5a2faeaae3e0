"""Text tables keep line ends inside values, and clusters need a shared folder."""

from __future__ import annotations

import types

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.session import checkpoint_root
from churnwise.sources.text_tables import read_features, write_features


def test_carriage_returns_survive_in_any_record(spark, tmp_path):
    # Made-up values with carriage returns, in the first record and later ones.
    rows = spark.range(3).select(*[
        F.element_at(F.array(F.lit("a\rb"), F.lit("x\r\ny"), F.lit("plain")), F.col("id").cast("int") + 1).alias(f.name)
        if f.name == "address" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.FEATURES
    ]).coalesce(1)
    write_features(rows, str(tmp_path / "features"))
    assert [r.address for r in read_features(spark, str(tmp_path / "features")).collect()] == ["a\rb", "x\r\ny", "plain"]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "k8s://host"])
def test_a_cluster_without_a_shared_folder_is_refused(master):
    unset = types.SimpleNamespace(get=lambda *_: None)
    context = types.SimpleNamespace(master=master, getConf=lambda: unset, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(types.SimpleNamespace(conf=unset, sparkContext=context))
