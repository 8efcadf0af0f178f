"""Tidy health-indicator tables built as Spark jobs.

The package turns raw public statistical releases (decoded workbook cells,
CSV rows, directory documents, lookups and stored web pages) into long
indicator tables per organisation and period, resolves organisations to
current care systems, apportions measures, rolls them up over fiscal periods
and joins them into a quarterly panel per care system.
"""

__version__ = "0.1.0"
