"""Planning jobs: the three-stage pipeline and plans with alternative allocation rules."""
