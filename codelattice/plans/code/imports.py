"""Jobs that build and analyze a checkout's module dependency graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.paths import leading_segments, segments
from codelattice.operators.classification import is_python_file, python_files, with_text
from codelattice.operators.components import strong_components
from codelattice.operators.keyed import lookup_join, with_endpoints
from codelattice.operators.pagerank import page_rank
from codelattice.operators.syntax import nearest, parse_syntax_nodes
from codelattice.operators.traversal import (
    Graph,
    build_graph,
    find_nearest_origins,
    reverse_arcs,
)
from codelattice.plans.checkout.changes import detect_changed_files, with_edits
from codelattice.plans.code.definitions import DEFINITION_TYPES
from codelattice.session import checkpoint, ensure_min_parallelism
from codelattice.sources.tables import read_checkout, read_table

_INNER_SCOPES = (
    *DEFINITION_TYPES,
    "Lambda",
    "ListComp",
    "SetComp",
    "DictComp",
    "GeneratorExp",
)


def _map_modules_to_files(files: DataFrame) -> DataFrame:
    """Map each ``module`` path (e.g. ``a/b``) to its ``file``. Packages take precedence."""
    as_package = F.regexp_extract("file_path", r"(?s)\A(.+)/__init__\.py\z", 1)
    as_plain_module = F.expr("left(file_path, length(file_path) - length('.py'))")
    return (
        files.select("file_path", F.posexplode(F.array(as_package, as_plain_module)))
        .filter("col != ''")
        .groupBy(F.col("col").alias("module"))
        .agg(F.min_by("file_path", "pos").alias("file"))
    )


def _base_package_depth() -> Column:
    return F.size(segments("file_path")) - F.col("level")


def _starts_below_root() -> Column:
    return (F.coalesce("level", F.lit(0)) == 0) | (_base_package_depth() > 0)


def _source_module() -> Column:
    """Return the root-relative path of ``m`` in ``from m import x``, or null for a plain import."""
    base_package = F.when(
        F.col("level") > 0, leading_segments("file_path", _base_package_depth())
    )
    return F.nullif(
        F.concat_ws("/", base_package, F.translate("module", ".", "/")), F.lit("")
    )


def _extract_import_references(files: DataFrame) -> DataFrame:
    """Return the candidate module paths of each imported name: ``itself`` and its ``parent``."""
    statements = parse_syntax_nodes(
        files, "module", "level", "names", types=["Import", "ImportFrom"]
    )
    return (
        statements.filter(_starts_below_root())
        .select("file_path", _source_module().alias("parent"), F.explode("names"))
        .selectExpr(
            "file_path AS importer",
            "if(col = '*', parent, concat_ws('/', parent, replace(col, '.', '/'))) AS itself",
            "parent",
        )
    )


def resolve_imports(checkout: DataFrame) -> DataFrame:
    """Return each dependency's ``importer`` and ``imported`` files and its ``mentions`` count."""
    files = checkout.filter(is_python_file())
    modules = _map_modules_to_files(files)
    references = _extract_import_references(with_text(files))
    for join_key in ("itself", "parent"):
        references = lookup_join(
            references, modules.toDF(join_key, f"{join_key}_file"), join_key, "left"
        )
    return (
        references.withColumn("imported", F.coalesce("itself_file", "parent_file"))
        .filter("imported != importer")
        .groupBy("importer", "imported")
        .agg(F.count("*").alias("mentions"))
    )


def import_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the imports of all Python files to files in the checkout.

    ``from m import x`` resolves to the module ``m.x`` if it exists, and otherwise to ``m``.
    """
    return resolve_imports(read_checkout(spark, data_dir))


def _extract_module_interfaces(files: DataFrame) -> DataFrame:
    """Extract each file's root node, ``from`` imports and top-level names (``offered``).

    Expects the output of ``with_edits``. The ``before`` and ``after`` flags indicate whether a row
    applies before and after the edits, so an unchanged file is parsed only once.
    """
    versions = files.selectExpr(
        "file_path",
        """stack(2, existed, as_before, old_content, false, exists AND NOT as_before, content)
           AS (before, after, content)""",
    ).filter("before OR after")
    nodes = parse_syntax_nodes(
        with_text(versions),
        *("module", "level", "names", "name", "bound_as", "context"),
        keys=["file_path", "before", "after"],
        types=["Module", "ImportFrom", "alias", "Name", *DEFINITION_TYPES],
        inside=nearest(_INNER_SCOPES),
    )
    exported_name_sql = """
        if(inside IS NULL AND (type != 'Name' OR context = 'Store'),
           coalesce(bound_as, substring_index(name, '.', 1)), NULL) AS offered
    """
    return nodes.selectExpr(
        "file_path",
        "before",
        "after",
        "type",
        "module",
        "level",
        "names",
        exported_name_sql,
    ).filter("type IN ('Module', 'ImportFrom') OR offered IS NOT NULL")


def _with_provider(
    imports: DataFrame, files: DataFrame, interfaces: DataFrame
) -> DataFrame:
    """Add each imported name's ``provider`` file and whether the import resolves (``works``)."""
    modules = _map_modules_to_files(files)
    df = imports.withColumn("itself", F.concat_ws("/", "parent", "name"))
    for join_key in ("itself", "parent"):
        df = lookup_join(
            df, modules.toDF(join_key, f"{join_key}_file"), join_key, "left"
        )
    df = df.selectExpr(
        "*", "coalesce(itself_file, nullif(parent_file, importer)) AS provider"
    )
    interfaces = interfaces.withColumnRenamed("file_path", "provider")
    parsed_files = interfaces.groupBy("provider").agg(
        F.expr("any(offered <=> '*') AS has_star")
    )
    exports = interfaces.selectExpr(
        "provider", "offered AS name", "true AS is_offered"
    ).distinct()
    df = lookup_join(
        lookup_join(df, parsed_files, "provider", "left"),
        exports,
        ["provider", "name"],
        "left",
    )
    is_resolved = "has_star IS NOT NULL AND (itself_file IS NOT NULL OR has_star OR is_offered IS TRUE)"
    return df.selectExpr(*imports.columns, "provider", f"{is_resolved} AS works")


def broken_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ``from m import x`` in the edited checkout that resolved only before the edits.

    An import resolves if the module ``m.x`` parses or, when there is no such module, if ``m``
    parses and has a top-level binding of ``x`` or a top-level star import. ``provider`` is the file
    that previously supplied the name, and ``reason`` is 'deleted', 'unparsable' or 'name_removed'.
    """
    edits = read_table(spark, data_dir, "file_edits")
    files = checkpoint(with_edits(read_checkout(spark, data_dir), edits))
    interfaces = checkpoint(
        _extract_module_interfaces(ensure_min_parallelism(files, "file_path"))
    )
    raw_module_name = F.concat_ws("", F.repeat(F.lit("."), "level"), "module").alias(
        "module"
    )
    imports = (
        interfaces.filter(
            F.expr("after AND type = 'ImportFrom'") & _starts_below_root()
        )
        .select("file_path", raw_module_name, _source_module(), F.explode("names"))
        .toDF("importer", "module", "parent", "name")
        .filter("name != '*'")
        .distinct()
    )
    before_edits = _with_provider(
        imports, files.filter("existed"), interfaces.filter("before")
    )
    previously_valid = before_edits.filter("works").selectExpr(
        *imports.columns, "provider AS file_path"
    )
    after_edits = _with_provider(
        previously_valid, files.filter("exists"), interfaces.filter("after")
    )
    parsed_files = interfaces.filter("after AND type = 'Module'").selectExpr(
        "file_path", "true parses"
    )
    reason_sql = "if(NOT exists, 'deleted', if(parses, 'name_removed', 'unparsable'))"
    return (
        after_edits.filter("NOT works")
        .join(files.select("file_path", "exists"), "file_path")
        .join(parsed_files, "file_path", "left")
        .selectExpr(
            "importer",
            "module",
            "name",
            "file_path AS provider",
            f"{reason_sql} AS reason",
        )
    )


def _build_import_arcs(checkout: DataFrame) -> DataFrame:
    return resolve_imports(checkout).selectExpr(
        "importer AS source_id", "imported AS target_id"
    )


def _build_module_graph(checkout: DataFrame, files: DataFrame) -> Graph:
    vertices = files.withColumnRenamed("file_path", "id")
    folder = leading_segments("id", F.size(segments("id")) - 1)
    packages = [leading_segments(folder, F.lit(depth)) for depth in (1, 2, 3)]
    return build_graph(vertices, _build_import_arcs(checkout), packages)


def import_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular imports as strongly connected components of the module graph."""
    checkout = read_checkout(spark, data_dir)
    graph = _build_module_graph(
        checkout, checkout.filter(is_python_file()).select("file_path")
    )
    components = checkpoint(strong_components(graph))
    return (
        with_endpoints(graph.arcs, components)
        .filter("source_component = target_component")
        .groupBy("source_id", "source_component", "source_size")
        .count()
        .toDF("file_path", "cycle_id", "cycle_size", "imports_inside")
    )


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every file that transitively depends on a modified or deleted file.

    ``cause`` is the nearest such file. Rows with category 'test' identify the tests to rerun.
    """
    checkout = read_checkout(spark, data_dir)
    graph = _build_module_graph(
        checkout, python_files(checkout).select("file_path", "category")
    )
    changed = detect_changed_files(spark, data_dir).filter(
        "change IN ('modified', 'deleted')"
    )
    seeds = graph.seeds("true").join(
        changed.selectExpr("file_path AS id"), "id", "left_semi"
    )
    affected = find_nearest_origins(reverse_arcs(graph.arcs), seeds)
    return affected.join(graph.vertices, ["part", "id"]).selectExpr(
        "id AS file_path", "category", "hops", "origin AS cause"
    )


def module_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank modules by how much code depends on them, using PageRank on the import graph."""
    files = read_checkout(spark, data_dir).filter(is_python_file())
    arcs = checkpoint(_build_import_arcs(files))
    importer_counts = arcs.groupBy(F.col("target_id").alias("id")).count()
    return (
        page_rank(files.selectExpr("file_path AS id"), arcs)
        .join(importer_counts, "id", "left")
        .selectExpr("id AS file_path", "coalesce(count, 0) AS importers", "score")
    )
