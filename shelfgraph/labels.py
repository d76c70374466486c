"""Constants for graph element kinds and labels."""

VERTEX = "vertex"
EDGE = "edge"
KINDS = (VERTEX, EDGE)

ENDS = ("src", "dst")

# Key columns for each element kind.
KEYS = {VERTEX: ("vertex_id",), EDGE: ("label", "src", "dst")}

# Any graph table column not listed here is a property.
STRUCTURE_COLUMNS = (
    "vertex_id",
    "edge_id",
    "label",
    *ENDS,
    "version",
    "written_at",
    "step_no",
)

ITEM = "Item"
CATEGORY = "Category"
CUSTOMER = "Customer"
QUESTION = "Question"

VIEWED_WITH = "viewed_with"
ALSO_BOUGHT = "also_bought"
PURCHASED_WITH = "purchased_with"
BOUGHT_AFTER_VIEWING = "bought_after_viewing"
BELONGS_IN_CATEGORY = "belongs_in_category"
HAS_SALES_RANK = "has_salesRank"
REVIEWED = "reviewed"

RELATED_LABELS = (VIEWED_WITH, ALSO_BOUGHT, PURCHASED_WITH, BOUGHT_AFTER_VIEWING)
CO_PURCHASE_LABELS = (ALSO_BOUGHT, PURCHASED_WITH)

# Edge labels extracted from a product document in a standard load and in a full catalog load.
CORE_PRODUCT_LABELS = (BELONGS_IN_CATEGORY, VIEWED_WITH, ALSO_BOUGHT, PURCHASED_WITH)
ALL_PRODUCT_LABELS = (*CORE_PRODUCT_LABELS, BOUGHT_AFTER_VIEWING, HAS_SALES_RANK)


def property_columns(columns: list[str]) -> list[str]:
    """Return the property (non-structural) columns of a graph table."""
    return [name for name in columns if name not in STRUCTURE_COLUMNS]
