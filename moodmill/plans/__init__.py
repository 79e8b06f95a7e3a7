"""Project configuration, job planning and orchestration."""
