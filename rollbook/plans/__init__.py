"""Batch jobs.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. In this package, a
*student* is a person who is listed in ``study_cohort`` and has a current row in ``person_names``.
"""
