"""Whole jobs over a folder of raw extracts.

Every job takes ``(spark, data_dir)`` plus keyword parameters, reads the raw
tables it needs with their declared schemas, and returns a lazy DataFrame (or
the table it wrote, read back). Jobs never collect rows to the driver.
"""
