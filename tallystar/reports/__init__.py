"""Business reports over a :class:`~tallystar.plans.mart.Mart`.

:mod:`tallystar.reports.jobs` runs each report on a directory of extracts.
"""
