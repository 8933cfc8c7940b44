"""Jobs that cluster dish name variants and group sites served by the same kitchen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from mealgrid.functions.arrays import set_fingerprint
from mealgrid.functions.cells import is_non_empty
from mealgrid.operators.components import label_components
from mealgrid.operators.orders import CHOICE_COLUMNS
from mealgrid.operators.similarity import find_similar_sites
from mealgrid.operators.skew import add_group_aggregates
from mealgrid.operators.spelling import cluster_spellings
from mealgrid.operators.tabs import get_distinct_dishes_by_date
from mealgrid.sources.storage import materialize
from mealgrid.sources.tables import Tables


def dish_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling on tabs and order forms to a canonical dish name, so that typos do not split counts.

    Spellings are in the same cluster if they differ only in character width, case and whitespace, or
    if they are connected by a chain of single-character typos.
    """
    tables = Tables(spark, data_dir)
    order_names = tables.order_forms.select(
        explode(array(*CHOICE_COLUMNS)).alias("name")
    )
    all_names = (
        tables.day_tabs.select("name")
        .unionByName(order_names)
        .filter(is_non_empty("name"))
    )
    return cluster_spellings(all_names.groupBy("name").agg(count("*").alias("uses")))


def shared_menu_groups(
    spark: SparkSession, data_dir: str, *, min_dishes: int = 5
) -> DataFrame:
    """Group sites that appear to be served by the same kitchen, so that their orders can be pooled.

    Two sites are linked if they offered an identical set of at least ``min_dishes`` dishes on the same
    date. To avoid generating all pairs, each site gets an edge only to the lowest site ID with that menu.
    """
    tabs = Tables(spark, data_dir).day_tabs
    menus = (
        get_distinct_dishes_by_date(tabs)
        .groupBy("site_id", "menu_date")
        .agg(set_fingerprint("name").alias("menu"))
    )
    menus = materialize(menus.filter(col("menu.size") >= min_dishes))
    edges = add_group_aggregates(
        menus, ["menu", "menu_date"], b=F.min("site_id")
    ).withColumnRenamed("site_id", "a")

    sites = materialize(
        label_components(tabs.select("site_id").distinct(), "site_id", edges)
    )
    groups = add_group_aggregates(
        sites, ["component"], group_id=F.min("site_id"), group_size=count("*")
    )
    return groups.drop("component")


def similar_site_menus(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of sites that offered largely the same dishes on the same dates.

    The reported values are exact, but candidate generation is approximate. The false negative rate is
    about 1 in 60 at a similarity of 0.5, and negligible at 0.6 and above.
    """
    return find_similar_sites(
        get_distinct_dishes_by_date(Tables(spark, data_dir).day_tabs), threshold
    )
