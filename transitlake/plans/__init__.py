"""Runnable jobs.  Each public job takes ``(spark, tables_dir)``, the folder
holding the raw tables, and returns a DataFrame; jobs that land or publish
data do so under a fresh folder of the session's shared checkpoint area and
return what they wrote, read back."""
