"""Ready-made jobs over the standard tables, one function ``(spark, root)`` per job.

Modules by domain: ``corpus`` (text lines), ``weather`` (fixed-width weather
records and stations), ``aplogs`` (access-point syslog lines), ``calls``
(caller/callee lines), ``links`` (link graph, page catalog, start ranks) and
``streams`` (the streaming jobs run over a table until it is drained).
"""
