"""String constants for categorical values in the data."""

# Event types recognized by the loader. Events of other types are stored as well.
PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
CREATE = "CreateEvent"
DELETE = "DeleteEvent"
RELEASE = "ReleaseEvent"

# Not recognized by the loader; analytics queries parse it from the stored raw payloads.
REVIEW = "PullRequestReviewEvent"

# Event types copied to the funnel table.
FUNNEL_TYPES = (STAR, FORK, PULL_REQUEST)

# Actions of pull request, issue and release events.
OPENED = "opened"
REOPENED = "reopened"
CLOSED = "closed"
PUBLISHED = "published"

# Contribution types. Commits have no author login, so commit edges are attributed to the pusher.
PR_AUTHOR = "pr_author"
COMMIT_AUTHOR = "commit_author"

# Reject reasons for quarantined lines.
NOT_JSON = "json"
INVALID_ENVELOPE = "validation"
