"""Jobs: operators composed over a folder of tables, one function per question.

Every job takes (spark, data_dir), reads the tables it needs from that
folder under their declared schemas and returns a lazy DataFrame.
"""
