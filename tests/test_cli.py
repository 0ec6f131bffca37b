"""The command line runs produce, bronze, silver and gold in turn on one root."""

from __future__ import annotations

import tempfile

from triplake.__main__ import main
from triplake.plans.pipeline import read_bronze, read_silver
from triplake.workspace import Layout


def test_cli_layers(spark):
    root = tempfile.mkdtemp(prefix="triplake-cli-")
    main(["produce", "--root", root, "--rows", "500", "--events-per-second", "0.02"])
    for layer in ("bronze", "silver", "gold"):
        main([layer, "--root", root, "--available-now"])
    layout = Layout(root=root)
    assert read_bronze(spark, layout.table("bronze")).count() == 500
    assert read_silver(spark, layout.table("silver")).count() == 500
    assert spark.read.parquet(layout.table("gold")).count() > 0
