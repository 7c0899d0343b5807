"""Parse and build network documents, the nested JSON format that graph viewers load.

A document has the shape `{data: {...}, elements: {nodes: [{data}], edges: [{data}]}}`. The readers
accept files (`file_path`, `file_text`) from `read_folder`, a table or a stream.
"""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    lit,
    to_json,
    when,
)

from rxweave.functions.fields import evaluate_once
from rxweave.functions.herbal import (
    FEATURES,
    alias_as_features,
    feature_names,
    get_feature_width,
)
from rxweave.functions.runs import base_name, parse_tagged_file_name
from rxweave.sources.results import EDGE_FIELDS, Field, flatten_nodes, node_fields

# Maps correct keys to the misspelled versions found in older documents.
LEGACY_FIELD_NAMES = {
    "meridianKIDNEY": "meridianKINDEY",
    "itemsetSupportPercent": "itemsetSupportPecent",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def list_result_files(
    files: DataFrame, folder: str, extension: str = "json"
) -> DataFrame:
    """Filter to files directly in `folder` with the given extension (case-insensitive).

    Adds `file_name` and the `collection`, `support_pct` and `confidence_pct` parsed from it.
    """
    file_name = base_name("file_path")
    in_folder = col("file_path") == concat(lit(f"{folder.rstrip('/')}/"), file_name)
    matching_files = files.filter(
        in_folder & file_name.rlike(rf"(?i)\.\Q{extension}\E\z")
    )
    return matching_files.withColumns(
        {"file_name": file_name, **parse_tagged_file_name(file_name)}
    )


def _with_readable_flag(files: DataFrame) -> DataFrame:
    """Add a `readable` flag that is true if the text is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel object with a random key. The sentinel is the
    second element only if the text is exactly one value.
    """
    sentinel_key = f"end_{uuid.uuid4().hex}"
    wrapped = concat(lit("["), "file_text", lit(f',{{"{sentinel_key}":true}}]'))
    probe = from_json(
        wrapped, f"ARRAY<STRUCT<{sentinel_key}: BOOLEAN>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = f"get(probe, 0) IS NOT NULL AND get(probe, 1).{sentinel_key}"
    with_probe = files.withColumn("probe", evaluate_once(probe))
    return with_probe.selectExpr(
        *files.columns, f"({is_single_object}) IS TRUE AS readable"
    )


def _get_json_keys(field: Field) -> list[str]:
    return [field.stored, *filter(None, [LEGACY_FIELD_NAMES.get(field.stored)])]


def _build_entry_schema(
    fields: Sequence[Field], columns: Collection[str] | None
) -> str:
    """Build the entry DDL with string values, since sites write both quoted and unquoted numbers."""
    selected = [field for field in fields if columns is None or field.column in columns]
    # Parquet cannot store an empty struct, so always keep at least one field.
    fields_ddl = ", ".join(
        f"{key}: STRING"
        for field in selected or fields[:1]
        for key in _get_json_keys(field)
    )
    return f"ARRAY<STRUCT<data: STRUCT<{fields_ddl}>>>"


def parse_documents(
    files: DataFrame,
    node_columns: Collection[str] | None = None,
    edge_columns: Collection[str] | None = None,
    width: int = len(FEATURES),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each file into `readable`, `run_tag`, `collection` and nested `nodes` and `edges`.

    Unreadable files retain their `file_text` and have nulls in the parsed columns. Pass
    `node_columns` and `edge_columns` to prune the schema so the parser skips unused fields.
    `width` is the number of features to read per node.
    """
    schema = f"""data STRUCT<name: STRING, collection: STRING>, elements STRUCT<
        nodes: {_build_entry_schema(node_fields(width), node_columns)},
        edges: {_build_entry_schema(EDGE_FIELDS, edge_columns)}>"""
    return (
        _with_readable_flag(files)
        .withColumn("document", when(col("readable"), from_json("file_text", schema)))
        .selectExpr(
            "file_path",
            *keep,
            "readable",
            "IF(readable, NULL, file_text) AS file_text",
            "document.data.name AS run_tag",
            "document.data.collection",
            "document.elements.nodes",
            "document.elements.edges",
        )
    )


def unreadable(documents: DataFrame) -> DataFrame:
    return documents.filter("NOT readable").select("file_path", "file_text")


def _get_parsed_keys(documents: DataFrame, kind: str) -> list[str]:
    return documents.schema[f"{kind}s"].dataType.elementType["data"].dataType.names


def _explode_entries(
    documents: DataFrame, kind: str, fields: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    parsed_keys = _get_parsed_keys(documents, kind)

    def build_cast_expr(field: Field) -> str:
        raw = f"coalesce({', '.join(f'entry.data.{key}' for key in _get_json_keys(field))})"
        typed = f"try_cast({raw} AS {field.type})"
        if field.type == "BIGINT":
            decimal = f"try_cast({raw} AS DECIMAL(38, 18))"
            typed = f"coalesce({typed}, IF({decimal} % 1 = 0, try_cast({decimal} AS BIGINT), NULL))"
        return f"{typed} AS {field.column}"

    return (
        documents.selectExpr(
            "file_path", *keep, f"posexplode_outer({kind}s) AS (position, entry)"
        )
        .filter("position IS NOT NULL")
        .selectExpr(
            "file_path",
            *keep,
            f"position AS {kind}_pos",
            *(
                build_cast_expr(field)
                for field in fields
                if field.stored in parsed_keys
            ),
        )
    )


def document_nodes(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per node, with its index in `node_pos` and a `features` array."""
    max_width = len(FEATURES) + len(_get_parsed_keys(documents, "node"))
    nodes = _explode_entries(documents, "node", node_fields(max_width), keep)
    if not (
        columns := [name for name in feature_names(max_width) if name in nodes.columns]
    ):
        return nodes
    return nodes.select("*", alias_as_features(array(*columns), len(columns))).drop(
        *columns
    )


def document_edges(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per edge, with its index in `edge_pos`."""
    return _explode_entries(documents, "edge", EDGE_FIELDS, keep)


def assemble_documents(
    networks: DataFrame, nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Serialize each network as a `<stem>.json` document, in the line format of `write_files`.

    All three DataFrames hold their payload in a `data` struct. Each document is collected into a
    single row, which is safe for rule networks because the support threshold bounds their size.
    """

    def collect_entries(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            expr(f"sort_array(collect_list(struct(data))) AS {alias}")
        )

    elements = (
        "named_struct('nodes', nvl(nodes, array()), 'edges', nvl(edges, array()))"
    )
    document = expr(f"named_struct('data', data, 'elements', {elements})")
    return (
        networks.join(collect_entries(nodes, "nodes"), list(keys), "left")
        .join(collect_entries(edges, "edges"), list(keys), "left")
        .select(
            expr("stem || '.json' AS file_name"),
            lit(0).alias("line_no"),
            to_json(document, {"ignoreNullFields": "false"}).alias("line_text"),
        )
    )


def build_network_documents(
    runs: DataFrame, nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the full document of each run (`stem`, `run_tag`, `collection`) for `write_files`."""
    fields = node_fields(get_feature_width(nodes))
    node_id_expr, *node_exprs = (
        f"{field.column} AS {field.stored}" for field in fields
    )
    edge_exprs = (f"{field.column} AS {field.stored}" for field in EDGE_FIELDS)
    node_data = f"struct({node_id_expr}, id AS name, {', '.join(node_exprs)}) AS data"
    return assemble_documents(
        runs.selectExpr(*keys, "stem", "struct(run_tag AS name, collection) AS data"),
        flatten_nodes(nodes).selectExpr(*keys, node_data),
        edges.selectExpr(*keys, f"struct({', '.join(edge_exprs)}) AS data"),
        keys,
    )
