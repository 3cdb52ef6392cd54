"""Machine learning jobs on sales data: estimates, forecasts, scores and recommendations."""

from marginbook.models.anomalies import unusual_invoice_ranking
from marginbook.models.costs import missing_cost_estimates
from marginbook.models.customers import customer_lapse_risk, customer_segments
from marginbook.models.forecast import income_forecast
from marginbook.models.payments import usd_payment_scores
from marginbook.models.recommendations import product_recommendations

__all__ = [
    "customer_lapse_risk",
    "customer_segments",
    "income_forecast",
    "missing_cost_estimates",
    "product_recommendations",
    "unusual_invoice_ranking",
    "usd_payment_scores",
]
