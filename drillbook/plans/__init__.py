"""The named queries, by subject area.

Each is a function of a session and a data folder (see ``sources.readers.Dataset``) that returns a
DataFrame. Those that write tables also take an ``output`` folder; by default they use a new one in
the shared workspace. Where plain SQL can state a query's result, ``<name>.sql`` lies beside it.
"""
