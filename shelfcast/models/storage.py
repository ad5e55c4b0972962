"""Model storage in two Parquet tables, ``model_columns`` and ``model_nodes``, without pickling."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from operator import itemgetter

from pyspark.sql import SparkSession

from shelfcast.models.trees import ModelColumn, ModelError, Node, TreeModel
from shelfcast.schemas import table_ddl
from shelfcast.sellers import COMPETITORS
from shelfcast.sources.store import CommitLog
from shelfcast.sources.tables import read_table, create_small_dataframe

# Every task holds a full copy of the models. This allows two models of 1000 full trees of depth 9.
MAX_MODEL_ROWS = 2_100_000


def save_models(
    spark: SparkSession,
    location: str,
    models: Mapping[str, TreeModel],
    parameters: Mapping[str, Mapping[str, object]],
) -> None:
    """Save the competitors' models, and their training parameters as JSON, in one commit."""
    column_rows = [
        (competitor, col_no, *column)
        for competitor, model in models.items()
        for col_no, column in enumerate(model.columns, start=1)
    ]
    node_rows = [
        (competitor, tree_no, node_no, *node)
        for competitor, model in models.items()
        for tree_no, tree in model.trees.items()
        for node_no, node in tree.items()
    ]
    parameter_rows = [
        (json.dumps({"competitor": name, **parameters[name]}),) for name in models
    ]

    def save(path: str) -> None:
        for table, rows in {
            "model_columns": column_rows,
            "model_nodes": node_rows,
        }.items():
            df = create_small_dataframe(spark, rows, table_ddl(table))
            df.coalesce(1).write.parquet(f"{path}/{table}.parquet")
        create_small_dataframe(spark, parameter_rows, "line string").coalesce(
            1
        ).write.text(f"{path}/parameters")

    CommitLog(spark, location).write(save, full=True)


def load_models(
    spark: SparkSession, location: str, required: Sequence[str] = COMPETITORS
) -> dict[str, TreeModel]:
    """Load and validate models from the latest commit at ``location``, or a folder of tables."""
    folder = _current_folder(spark, location)
    columns = load_column_lists(spark, folder)
    trees: dict[str, dict[int, dict[int, Node]]] = defaultdict(dict)
    for row in _read_model_rows(spark, folder, "model_nodes"):
        tree = trees[row["competitor"]].setdefault(row["tree_no"], {})
        tree[row["node_no"]] = Node(*(row[name] for name in Node._fields))

    models = {
        name: TreeModel(columns[name], trees[name]) for name in columns if name in trees
    }
    if missing := [name for name in required if name not in models]:
        raise ModelError(f"{location} holds no complete model for {', '.join(missing)}")
    for model in models.values():
        model.check()
    return models


def load_column_lists(
    spark: SparkSession, location: str
) -> dict[str, tuple[ModelColumn, ...]]:
    """Load each competitor's ordered model columns without loading the trees."""
    rows = _read_model_rows(spark, _current_folder(spark, location), "model_columns")
    columns: dict[str, tuple[ModelColumn, ...]] = defaultdict(tuple)
    for row in sorted(rows, key=itemgetter("competitor", "col_no")):
        columns[row["competitor"]] += (
            ModelColumn(*(row[name] for name in ModelColumn._fields)),
        )
    return dict(columns)


def _current_folder(spark: SparkSession, location: str) -> str:
    return (CommitLog(spark, location).current() or [location])[-1]


def _read_model_rows(spark: SparkSession, folder: str, table: str) -> list[dict]:
    rows = read_table(spark, folder, table).limit(MAX_MODEL_ROWS + 1).toArrow()
    if rows.num_rows > MAX_MODEL_ROWS:
        raise ModelError(
            f"{table} has more than {MAX_MODEL_ROWS} rows, too many to send to tasks"
        )
    return [row | {"categories": tuple(row["categories"])} for row in rows.to_pylist()]
