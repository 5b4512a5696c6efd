"""Bills of materials for products that are sold as kits of other products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project, passthrough_columns
from cuadre.model.children import KIT_COMPONENTS
from cuadre.operators.graphs import expand_to_leaves
from cuadre.operators.unnest import unnest


def explode_kits(products: DataFrame) -> DataFrame:
    """Recursively expand each kit into its leaf components and their total quantities.

    A null quantity defaults to 1. A kit that reaches a cycle cannot be fully expanded
    and produces a single row with ``cyclic`` set to true.
    """
    edges = project(
        unnest(products, KIT_COMPONENTS.only("subitem_id", "cantidad")).where(
            "subitem_id IS NOT NULL"
        ),
        root=KIT_COMPONENTS.key,
        node="subitem_id",
        weight=F.coalesce("cantidad", F.lit(1)),
    )
    return project(
        expand_to_leaves(edges),
        kit_id="root",
        component_id="leaf",
        quantity="weight",
        **passthrough_columns("depth", "cyclic"),
    )
