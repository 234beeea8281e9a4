"""The analytic and load jobs. Each domain module holds DataFrame-to-DataFrame
functions; ``model`` wires them over one folder of input tables and ``runs``
exposes one ``(spark, root)`` entry point per job."""
