'PushEvent', 'PullRequestEvent', 'WatchEvent', 'ForkEvent', 'IssuesEvent', 'IssueCommentEvent',
'CreateEvent', 'DeleteEvent', 'ReleaseEvent'
