"""Read-only audits of referential integrity, deleted records and stale tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import (
    Tables,
    fill_missing_groups,
    literal_table,
    project,
    union_by_name,
    union_with_label,
    passthrough_columns,
)
from cuadre.functions.money import coalesce_zero
from cuadre.functions.text import clean_text
from cuadre.functions.variant import json_text, read_json
from cuadre.model.children import CHILD_TABLES, INVOICE_LINES, INVOICE_TAXES
from cuadre.model.entities import (
    ENTITIES_BY_NAME,
    ENTITIES_BY_TABLE,
    DOCUMENT_TABLES,
    MASTER_TABLES,
    Entity,
    Field,
)
from cuadre.model.relations import (
    BRONZE_LOOKUP_RELATIONS,
    LOOKUP_RELATIONS,
    RELATIONS,
    SOFT_REFERENCES,
    Relation,
)
from cuadre.operators.integrity import (
    group_by_child_table,
    build_foreign_key_report,
    nullify_orphans,
    find_orphan_rows,
    get_relation_tables,
)
from cuadre.operators.joins import fits_broadcast, materialize_for_join
from cuadre.operators.listings import get_accepted_records
from cuadre.operators.pages import ARRIVAL_ORDER, select_pages
from cuadre.operators.silver import (
    CLEANERS,
    select_silver_keyed_tables,
    with_silver_keys,
)
from cuadre.operators.sync import FULL
from cuadre.operators.unnest import unnest
from cuadre.sources.scratch import materialize

# Parent tables for which documents embed the name as well as the foreign key.
RECOVERABLE_PARENTS = ("contactos", "cuentas_bancarias")


def orphan_audit(bronze: Tables) -> DataFrame:
    """Report the orphan row count and repair action for each lookup relation."""
    action = F.when(F.col("orphans") == 0, "OK-direct FK").otherwise(
        F.format_string("ORPHANS=%d -> set NULL", "orphans")
    )
    report = build_foreign_key_report(
        select_silver_keyed_tables(bronze, get_relation_tables(LOOKUP_RELATIONS)),
        LOOKUP_RELATIONS,
    )
    return project(
        report,
        **passthrough_columns("child", "fk_column", "parent", "orphans"),
        action=action,
    )


def preview_repair(bronze: Tables, table: str) -> DataFrame:
    """Return the cleaned table with orphaned foreign keys set to null and counted per row in ``nulled_keys``."""
    lookups = group_by_child_table(LOOKUP_RELATIONS)[table]
    non_null_key_count = F.array_size(
        F.array_compact(F.array(*(relation.column for relation in lookups)))
    )
    cleaned = CLEANERS[table](bronze[table]).withColumn(
        "keys_before", non_null_key_count
    )
    repaired = nullify_orphans(
        cleaned,
        lookups,
        select_silver_keyed_tables(bronze, (relation.parent for relation in lookups)),
    )
    return repaired.withColumn(
        "nulled_keys", F.col("keys_before") - non_null_key_count
    ).drop("keys_before")


def relation_audit(silver: Tables) -> DataFrame:
    """List all 41 relations with their key columns and counts of matched, null-key and orphan rows.

    ``key_type`` is the type of the parent's primary key. Composite keys are comma-separated.
    """

    def describe_keys(relation: Relation) -> tuple[str, ...]:
        types = dict(silver[relation.parent].dtypes)
        return relation.name, *map(
            ", ".join,
            (
                relation.columns,
                relation.parent_columns,
                map(types.get, relation.parent_columns),
            ),
        )

    report = build_foreign_key_report(silver, RELATIONS)
    schema = (
        "constraint_name string, child_key string, parent_key string, key_type string"
    )
    keys = literal_table(
        report.sparkSession, list(map(describe_keys, RELATIONS)), schema
    )
    nullable = F.col("constraint_name").isin(
        [relation.name for relation in LOOKUP_RELATIONS]
    )
    return project(
        report.join(keys, "constraint_name"),
        **passthrough_columns(
            "constraint_name", "child", "child_key", "parent", "parent_key", "key_type"
        ),
        on_delete=F.when(nullable, "set null").otherwise("cascade"),
        linked=F.expr("row_count - null_keys - orphans"),
        **passthrough_columns("null_keys", "orphans"),
    )


def soft_reference_audit(bronze: Tables) -> DataFrame:
    """Count null and dangling references in the nested elements of each child table."""
    children = {child.name: child for child in CHILD_TABLES}
    tables = select_silver_keyed_tables(
        bronze, (relation.parent for relation in SOFT_REFERENCES)
    )
    for relation in SOFT_REFERENCES:
        child = children[relation.child]
        tables[relation.child] = unnest(
            bronze[child.parent], child.only(relation.column)
        )
    return project(
        build_foreign_key_report(tables, SOFT_REFERENCES),
        **passthrough_columns("child", "parent", "row_count"),
        null_refs="null_keys",
        dangling="orphans",
        missing_parents="missing_parents",
    )


def find_orphan_invoice_rows(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the lines and line taxes of ``landed`` invoices that have no parent row in ``stored``."""
    landed = materialize_for_join(landed.select("id", "items"))
    parents = {
        INVOICE_LINES.parent: with_silver_keys(stored, INVOICE_LINES.parent),
        INVOICE_LINES.name: unnest(stored, INVOICE_LINES.only()),
    }
    orphans_by_table = {}
    for table in (INVOICE_LINES, INVOICE_TAXES):
        (relation,) = group_by_child_table(RELATIONS)[table.name]
        orphans = find_orphan_rows(
            unnest(landed, table.only()), relation, parents[relation.parent]
        )
        orphans_by_table[table.name] = orphans.withColumnRenamed("linea", "item_linea")
    return union_with_label(orphans_by_table).fillna(0, ["impuesto_linea"])


def missing_parents(bronze: Tables) -> DataFrame:
    """Build placeholder rows for deleted contacts and bank accounts, using the latest name in their documents."""
    relations = [
        relation
        for relation in BRONZE_LOOKUP_RELATIONS
        if relation.parent in RECOVERABLE_PARENTS
    ]
    per_name = (
        union_by_name(
            _extract_named_references(bronze, relation) for relation in relations
        )
        .groupBy("parent", "source_id", "nombre")
        .agg(
            F.count("*").alias("documents"),
            F.min("fecha").alias("first"),
            F.max("fecha").alias("last"),
        )
    )
    newest_first = F.struct(F.isnull("last"), -F.unix_date("last"), "nombre")
    referenced_parents = per_name.groupBy("parent", "source_id").agg(
        F.sum("documents").alias("documents"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.min(F.when(F.isnotnull("nombre"), newest_first))["nombre"].alias("nombre"),
        F.count("nombre").alias("names"),
    )
    stored = union_with_label(
        {name: project(bronze[name], source_id="id") for name in RECOVERABLE_PARENTS},
        "parent",
    )
    return referenced_parents.join(stored, ["parent", "source_id"], "left_anti")


def _extract_named_references(bronze: Tables, relation: Relation) -> DataFrame:
    child_rows = bronze[relation.child].where(F.isnotnull(relation.column))
    # Matched rows need no parsing. Filter them out early only if a broadcast avoids shuffling full records.
    parent_keys = bronze[relation.parent].select(F.col("id").alias(relation.column))
    if fits_broadcast(parent_keys):
        child_rows = child_rows.join(
            F.broadcast(parent_keys), relation.column, "left_anti"
        )
    name_path = (
        ENTITIES_BY_TABLE[relation.child].field(relation.column).path.removesuffix("id")
        + "name"
    )
    return project(
        child_rows,
        parent=F.lit(relation.parent),
        source_id=relation.column,
        fecha="fecha",
        nombre=clean_text(read_json("datos_originales", "string", name_path)),
    )


def find_unlisted_products(bronze: Tables, responses: DataFrame) -> DataFrame:
    """Return stored products missing from every full listing, with the count of invoice lines referencing them."""
    pages = select_pages(responses, [ENTITIES_BY_NAME["items"]], FULL)
    listed_ids = materialize(get_accepted_records(pages).select("id").distinct())
    # No listed products means no data was received from the source, which is not evidence of deletion.
    unlisted = (
        bronze["productos"]
        .where(F.lit(not listed_ids.isEmpty()))
        .join(listed_ids, "id", "left_anti")
    )
    line_counts = (
        unnest(bronze["facturas_venta"], INVOICE_LINES.only("item_id"))
        .groupBy(F.col("item_id").cast("string").alias("id"))
        .count()
    )
    return project(
        unlisted.join(line_counts, "id", "left"),
        source_id="id",
        **passthrough_columns("nombre", "estado"),
        last_seen="sincronizado_en",
        invoice_lines=coalesce_zero("count"),
    )


def measure_staleness(bronze_snapshot: Tables, responses: DataFrame) -> DataFrame:
    """Measure how far silver tables built from ``bronze_snapshot`` lag behind the responses landed since."""
    entities = [ENTITIES_BY_TABLE[table] for table in MASTER_TABLES + DOCUMENT_TABLES]
    stored = union_with_label(
        {
            entity.table: project(
                bronze_snapshot[entity.table],
                id="id",
                old_status=_get_status_field(entity).column,
                built="sincronizado_en",
            )
            for entity in entities
        }
    )
    entity_filters = {entity: F.col("entity") == entity.name for entity in entities}
    landed = project(
        get_accepted_records(select_pages(responses, entities)),
        tabla=F.coalesce(
            *(
                F.when(condition, entity.table)
                for entity, condition in entity_filters.items()
            )
        ),
        id="id",
        arrival=F.struct(*ARRIVAL_ORDER),
        new_status=F.coalesce(
            *(
                F.when(condition, json_text("record", _get_status_field(entity).path))
                for entity, condition in entity_filters.items()
            )
        ),
        landed="fetched_at",
    )
    per_id = (
        union_by_name([stored, landed])
        .groupBy("tabla", "id")
        .agg(
            F.max("built").alias("built"),
            F.max("landed").alias("landed"),
            F.equal_null(F.max("old_status"), F.max_by("new_status", "arrival")).alias(
                "same_status"
            ),
        )
    )
    is_stale = F.isnotnull("built") & F.isnotnull("landed")
    stats = per_id.groupBy("tabla").agg(
        F.count("built").alias("silver_rows"),
        F.count_if(F.isnull("built")).alias("missing_rows"),
        F.count_if(is_stale).alias("stale_rows"),
        F.count_if(is_stale & ~F.col("same_status")).alias("status_changes"),
        F.max("built").alias("silver_as_of"),
        F.max("landed").alias("bronze_as_of"),
    )
    return fill_missing_groups(stats, "tabla", MASTER_TABLES + DOCUMENT_TABLES)


def _get_status_field(entity: Entity) -> Field:
    return entity.field(
        "estado_emision" if entity.table == "notas_debito" else "estado"
    )
