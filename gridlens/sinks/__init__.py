"""Writers for summaries, cells, rasters and metadata.

Every writer takes a destination folder, writes with Spark's executors in
parallel, replaces the folder when it exists (so a rerun leaves exactly one
copy), and returns what it wrote read back.
"""
