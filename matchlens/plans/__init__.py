"""Query plans: one function per job, each taking a session and the folder of input tables."""
