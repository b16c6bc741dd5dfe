"""Visitor-log analytics on Apache Spark.

Package layers, lowest first: ``functions`` provides column expressions, ``operators`` provides
domain-independent DataFrame transformations, ``sources`` and ``sinks`` handle I/O, ``analyses``,
``models`` and ``streaming`` analyze a visit table, and ``plans`` runs them on stored tables.
"""

from gatebook.conventions import LENIENT, STANDARD, Convention

__all__ = ["LENIENT", "STANDARD", "Convention"]
