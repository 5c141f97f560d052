"""Jobs: each takes a session and a landed folder and returns a DataFrame.

Jobs that the data model says must persist (loads, wide tables, log rows)
write under the session's warehouse (see ``ledgerline.session``) and return
the stored table read back.
"""
