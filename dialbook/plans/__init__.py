"""Job plans: warehouse build, reports, churn features and models."""
