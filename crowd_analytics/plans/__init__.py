"""Runnable jobs: each takes ``(spark, folder)``, reads the tables it needs from
the folder, and returns the result DataFrame. Reference SQL used by the tests
sits beside each job as a module constant."""
