"""End-to-end jobs. Each takes a Spark session and a folder of tables and returns a
DataFrame; jobs that store tables write them into a fresh run folder under the
session's shared folder and return what they read back."""
