"""Query plans: customer models, filters, reports, entity drill-downs and dashboards."""
