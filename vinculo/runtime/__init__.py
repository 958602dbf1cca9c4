"""What jobs need from their surroundings: a session, a shared file system, scratch space."""
