"""DataFrame operators for mining, graph analysis and enrichment.

The operators use generic transaction (`tid`) and item (`item`) columns, so they work on any basket
data. `by` names the grouping columns that identify independent analyses, such as a cohort, a clinic
or a run. These columns must have plain identifiers as names and contain no nulls. All groups are
processed together in a single query plan.
"""
