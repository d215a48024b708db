"""deedline: property-sale records as Spark jobs.

Cleans and deduplicates delivered sale records, maintains property and agent
dimensions, a sales fact, an agent-property bridge and a Type 2 sales history,
and derives analyst marts and task-runtime reports from them.
"""

__version__ = "0.1.0"
