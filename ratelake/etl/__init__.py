"""Extract, transform and load.

Each payload, file or batch is a *run*. A step processes all runs in one Spark job: a run with invalid data
fails in isolation and is excluded from downstream steps, while an error in the step itself fails the job.
"""
