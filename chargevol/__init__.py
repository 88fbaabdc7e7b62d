"""chargevol: radiology charge extracts turned into daily procedure volumes on Spark.

The library reads wide charge extracts (CSV) and code lookups (spreadsheet
workbooks), cleans and unpivots the charge slots, translates codes through the
charge masters and mapping tables, counts volumes per department, day and
billing code, keeps a partitioned history of published batches and writes the
upload files.  Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
