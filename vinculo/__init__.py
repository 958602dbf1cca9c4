"""Link environmental infraction notices to company registers, and report on the result.

The layers, each built on those before it:

``runtime``    the session, the shared file system and scratch tables
``functions``  column expressions for ids, codes, names, dates and delimited text
``operators``  table operators that know nothing of the domain and tolerate hot keys
``sources``    readers and writers
``plans``      the domain logic, from DataFrames to DataFrames
``streaming``  the same logic for data that keeps arriving
``jobs``       entry points that take a session and a folder of tables
"""

__version__ = "0.1.0"
