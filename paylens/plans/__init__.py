"""End-to-end jobs. Each public function of the plan modules takes a session and
the folder holding the source tables, and returns a DataFrame; jobs that write
put their output in a fresh folder under the session's shared work root."""
