"""Jobs that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.  Operators read only the columns they name, so any further
column of the input, whatever it is called, is ignored.
"""
