"""Replay a call log in parallel, with the same result as serial execution.

Every call gets a sequence number, ``turn``. Given the set of accepted calls, the state that each call sees can be
derived with as-of joins. The replay therefore uses fixed-point iteration: it starts from an estimate of that set,
evaluates all calls against the implied states, and uses the outcome as the next estimate. A call depends only on
earlier turns, so the iteration converges, and its only fixed point is the outcome of serial execution.

Long dependency chains are resolved within a pass: a return's backlog by a parallel fold, and conflicting
create calls by accepting them in ``turn`` order. Another pass is needed only for each link of a chain in which
one return's outcome changes another's, so two to four passes are typical. Each extra pass re-evaluates only its
``frontier``: the calls that share a return, a serial or a card with a call whose verdict has just changed.

``creations`` and ``moves`` prepare and evaluate the calls that change returns, and ``births`` resolves references to
returns that do not exist yet. ``timelines`` and ``queue_rows`` derive states from an estimate, and ``outcome``
iterates these two steps. ``effects`` converts the outcome into verdicts and tables, which ``call_log`` commits.
"""
