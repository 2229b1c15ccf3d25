"""Components for running a mini-batch through a model within a task: layer lists, numerical ops and solvers."""
