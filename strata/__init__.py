"""strata: a Spark-native retail revenue warehouse.

Raw client and purchase deliveries are landed as text (bronze), cleaned under a
strict or a lenient profile (silver), and modelled into a client dimension, a
purchase fact and revenue KPIs (gold). Every step is a DataFrame -> DataFrame
function built from Spark's own operators, so Catalyst plans it and the work
scales with the cluster.
"""

__version__ = "0.1.0"
