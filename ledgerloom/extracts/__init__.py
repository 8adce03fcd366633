"""Row-level extracts, each applying one reporting rule to a full input table.

Reports only show the final result of many filters, joins and cleaning steps. When a figure looks wrong, these
extracts show how each step transformed the underlying rows.
"""
