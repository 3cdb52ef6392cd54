"""Price analytics and market basket analysis."""

from marginbook.analytics.baskets import frequent_product_sets, products_bought_together
from marginbook.analytics.prices import (
    local_price_index,
    price_outliers,
    price_volume_bridge,
)

__all__ = [
    "frequent_product_sets",
    "local_price_index",
    "price_outliers",
    "price_volume_bridge",
    "products_bought_together",
]
