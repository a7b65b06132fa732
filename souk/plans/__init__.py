"""Jobs: functions of (spark, path) that load the typed tables and run an operator.

``path`` is a folder holding one ``<table>.parquet`` per table. Parameters
take the documented defaults; call the operators directly for others.
"""
