SELECT * FROM link_assignees
