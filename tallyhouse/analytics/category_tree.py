"""Product category hierarchy and sales rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import coalesce_zero, sum_or_zero
from tallyhouse.operators.hierarchy import ancestor_chains
from tallyhouse.operators.relational import lookup_join, summarize
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.warehouse.facts import SALES


def category_hierarchy(erp: ErpDataset) -> DataFrame:
    """Return each category's parent, root, depth and path. Root, depth and path are null in or below a cycle."""
    categories = _select_categories(erp)
    parents = categories.selectExpr("id AS parent_id", "name AS parent_name")
    hierarchy = lookup_join(categories, parents, ["parent_id"], "left").join(
        ancestor_chains(categories), ["id"]
    )
    return hierarchy.selectExpr(
        "id AS category_id",
        "name AS category_name",
        "parent_name",
        "IF(cyclic, NULL, element_at(chain, -1).id) AS root_id",
        "IF(cyclic, NULL, size(chain) - 1) AS depth",
        "IF(cyclic, NULL, array_join(reverse(chain.name), ' > ')) AS path",
    )


def category_tree_sales(erp: ErpDataset, model: SemanticModel) -> DataFrame:
    """Roll up sales, profit and active customers for each category, including its descendants.

    Sales are pre-aggregated by category and customer before the join to ancestor categories.
    """
    category_ancestors = ancestor_chains(_select_categories(erp)).selectExpr(
        "id AS product_category_id", "inline(chain) AS (category_id, category_name)"
    )
    customer_sales = summarize(
        model.rows(SALES, ["product_category_id", "cogs_signed"]),
        ["product_category_id", "customer_key"],
        net="sum(net_sales_signed)",
        cogs="sum(cogs_signed)",
        active="bool_or(net_sales_signed != 0)",
    )
    subtree_sales = summarize(
        lookup_join(
            customer_sales,
            category_ancestors.drop("category_name"),
            ["product_category_id"],
        ),
        ["category_id"],
        own=sum_or_zero("IF(product_category_id = category_id, net, 0)"),
        net=sum_or_zero("net"),
        cogs=sum_or_zero("cogs"),
        customers="count(DISTINCT IF(active, customer_key, NULL))",
    )
    subtree_sizes = summarize(
        category_ancestors, ["category_id", "category_name"], subtree_size="count(*)"
    )
    return subtree_sizes.join(subtree_sales, ["category_id"], "left").selectExpr(
        "category_id",
        "category_name",
        "subtree_size",
        f"{coalesce_zero('own')} AS own_net_sales",
        f"{coalesce_zero('net')} AS net_sales",
        f"{coalesce_zero('net - cogs')} AS gross_profit",
        "coalesce(customers, 0) AS active_customers",
    )


def _select_categories(erp: ErpDataset) -> DataFrame:
    return erp.master("product_category").selectExpr(
        "master_id AS id", "master_name AS name", "parent_id"
    )
