"""DataFrame -> DataFrame building blocks.

Every operator takes column names as arguments where it can, so the same
code serves any table, and returns a lazy DataFrame; nothing here collects
data to the driver.
"""
