"""Governance commands decided and applied as whole batches.

A batch holds the requests of one command.  Requests take effect in
``request_id`` order, each seeing the effects of earlier accepted ones, and
the first failing check rejects a request.  Instead of looping over
requests, every job computes the checks that do not depend on the batch
("static" checks) for all requests at once and resolves the order-dependent
ones with a window per key:

* first wins - per key (a grant pair, an access id, a tag name) the lowest
  request id passing every static check takes effect; later ones meet the
  duplicate or not-found check;
* last wins - every valid request is accepted and the highest request id per
  key sets the final value.

Each job returns a :class:`CommandResult`: one outcome row per request, the
new version of every changed table and the audit-log rows.
"""

from grantwise.operators.commands.common import CommandResult

__all__ = ["CommandResult"]
