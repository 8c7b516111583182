"""Sales and inventory analytics for a hardware-tool seller, built on Spark DataFrames.

The library loads the raw customer, vendor, product, invoice and invoice-line exports,
applies the declared column, key and reference rules in bulk, publishes typed tables and
answers the business reports over them.  Every job is a lazy DataFrame plan, so Catalyst
prunes columns, pushes filters to the scan and picks join strategies at run time.
"""

from tallybook.schema import Tables

__all__ = ["Tables"]
