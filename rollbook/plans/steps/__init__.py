"""Individual steps of the extract, each run in isolation on a full source table.

Use these to debug an output field: each shows the effect of one filter, join, latest-record
selection or recode on the source rows.
"""
