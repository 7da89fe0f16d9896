"""Query plans: business queries, measures, slicing, time intelligence and reports."""
