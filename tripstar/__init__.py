"""tripstar: taxi-trip feed landing, cleaning, profiling and star-schema loading on Spark.

The library is a set of DataFrame functions.  ``functions`` holds Column
expressions (number and time parsing, trip features), ``sources`` and
``sinks`` read and write tables, ``operators`` holds DataFrame-to-DataFrame
building blocks (cleaning rules and their audit, dimensions and facts,
profiles, distributed ordering helpers), ``plans`` composes them into the
jobs a data team runs, and ``streaming`` runs the cleaning continuously.
"""

__version__ = "0.3.0"
