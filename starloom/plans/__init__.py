"""Jobs over a folder of source tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (jobs that load tables write
first and return a report of what they stored).
"""
